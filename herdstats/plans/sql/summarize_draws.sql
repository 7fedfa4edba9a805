SELECT run_id, term, outcome, dau_id, yr, mon, age, sex, count(x) AS n_draws, avg(x) AS mean, stddev_samp(x) AS sd,
    quantile_cont(x, 0.025) AS q025, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.975) AS q975
FROM (SELECT *, if(isfinite(val), val, NULL) AS x FROM model_draws) GROUP BY ALL
