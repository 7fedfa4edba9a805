-- uses: population_totals, growth_rates
WITH quantities AS (
    SELECT run_id, dau_id, yr, unnest(['young', 'females', 'males', 'total', 'yf', 'mf', 'growth']) AS kind,
        unnest([young, females, males, total, yf, mf, growth]) AS x
    FROM population_totals JOIN growth_rates USING (run_id, draw, dau_id, yr)
    UNION ALL
    SELECT run_id, NULL, yr, 'total', if(count(total) = count(*), sum(total ORDER BY dau_id), NULL)
    FROM population_totals GROUP BY run_id, draw, yr
)
SELECT run_id, dau_id, yr, kind, count(x) AS n_draws, avg(x) AS mean, stddev_samp(x) AS sd,
    quantile_cont(x, 0.025) AS q025, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.975) AS q975
FROM quantities GROUP BY ALL
