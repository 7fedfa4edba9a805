-- uses: population_totals
SELECT run_id, draw, dau_id, yr, if(
    yr = first_yr, 1,
    (total + 0.001) / nullif(lag(total) OVER (PARTITION BY run_id, draw, dau_id ORDER BY yr) + 0.001, 0)
) AS growth, if(yr > first_yr AND growth > 0, ln(growth), NULL) AS log_growth
FROM population_totals JOIN model_runs USING (run_id)
