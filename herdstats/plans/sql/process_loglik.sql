-- uses: advance_cohorts, expected_fawns, draw_classes
WITH residuals AS (
    SELECT run_id, draw, dau_id, yr, n - expected AS residual, variance
    FROM advance_cohorts JOIN draw_classes USING (run_id, draw, dau_id, yr, age, sex)
    UNION ALL SELECT run_id, draw, dau_id, yr, residual, expected FROM expected_fawns
)
SELECT run_id, draw, dau_id, yr,
    if(count(residual) = 5, sum(
        if(variance > 0, -ln(2 * pi() * variance) / 2 - residual ** 2 / variance / 2, '-inf'::DOUBLE)
    ), NULL) AS loglik,
    if(count(residual) = 5 AND min(variance) > 0, sum(residual ** 2 / nullif(variance, 0)), NULL) AS chi2
FROM residuals GROUP BY ALL
