-- Totals are compared to twelve digits, so that the order of summation cannot break a tie.
-- uses: log_posterior
WITH scored AS (
    SELECT run_id, count(*)::INT AS n_draws,
        first(draw ORDER BY printf('%.11e', total)::DOUBLE DESC, draw) AS best_draw,
        avg(-2 * loglik) AS mean_deviance, mean_deviance + var_samp(-2 * loglik) / 2 AS dic
    FROM log_posterior WHERE isfinite(total) GROUP BY run_id
)
SELECT run_id, study_id, model_family, model_variant, coalesce(n_draws, 0) AS n_draws, best_draw, mean_deviance, dic,
    if(dic IS NULL, NULL, row_number() OVER (
        PARTITION BY study_id, model_family, first_yr, last_yr ORDER BY dic NULLS LAST, run_id
    ))::INT AS place
FROM model_runs SEMI JOIN log_posterior USING (run_id) LEFT JOIN scored USING (run_id)
