-- uses: log_priors
SELECT run_id, draw, n_nodes, log_prior FROM log_priors WHERE model_family = 'ipm'
