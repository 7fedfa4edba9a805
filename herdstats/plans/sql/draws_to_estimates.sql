-- uses: summarize_annual_rates, summarize_composition
WITH candidates AS (
    SELECT *, 3 AS age FROM summarize_annual_rates
    UNION ALL BY NAME SELECT * FROM summarize_composition WHERE kind IN ('yf', 'mf')
)
SELECT kind, dau_id, yr, age, sex, mean, 1 / (sd * sd) AS tau, run_id
FROM candidates JOIN model_runs USING (run_id) WHERE sd > 0
QUALIFY row_number() OVER (PARTITION BY kind, dau_id, yr, age, sex ORDER BY submitted_at DESC, run_id DESC) = 1
