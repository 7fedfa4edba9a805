-- The draws with a finite log posterior, and how many of them their run has.
-- uses: log_posterior
SELECT run_id, draw, count(*) OVER (PARTITION BY run_id)::INT AS n_draws FROM log_posterior WHERE isfinite(total)
