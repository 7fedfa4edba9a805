-- uses: log_priors, kf_loglik, ms_loglik, composition_loglik
-- uses: initial_loglik, process_loglik, harvest_loglik, estimate_loglik
WITH terms AS (
    SELECT run_id, draw, 0 AS process, loglik AS observed FROM kf_loglik
    UNION ALL SELECT run_id, draw, 0, loglik FROM ms_loglik
    UNION ALL SELECT run_id, draw, 0, loglik FROM composition_loglik
    UNION ALL SELECT run_id, draw, 0, loglik FROM harvest_loglik
    UNION ALL SELECT run_id, draw, 0, loglik FROM estimate_loglik
    UNION ALL SELECT run_id, draw, loglik, 0 FROM initial_loglik
    UNION ALL SELECT run_id, draw, loglik, 0 FROM process_loglik
    UNION ALL SELECT run_id, draw, 0, 0 FROM log_priors
), sums AS (
    SELECT run_id, draw, if(count(process) = count(*), sum(process), NULL) AS log_process,
        if(count(observed) = count(*), sum(observed), NULL) AS loglik
    FROM terms GROUP BY ALL
)
SELECT run_id, draw, study_id, model_family, log_prior, log_process, loglik, log_prior + log_process + loglik AS total
FROM log_priors JOIN sums USING (run_id, draw) JOIN model_runs USING (run_id, model_family)
