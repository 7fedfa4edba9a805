-- The sd is cut to 14 places, since equal draws can differ here by the order of summation.
-- uses: kf_annual_survival, ms_annual_rates
WITH rates AS (
    SELECT run_id, dau_id, sex, yr, 's' AS kind, s_annual AS x FROM kf_annual_survival
    UNION ALL
    SELECT run_id, dau_id, sex, yr, unnest(['s', 'h', 'o']), unnest([s_annual, h_annual, o_annual]) FROM ms_annual_rates
)
SELECT run_id, dau_id, sex, yr, kind, count(x) AS n_draws, avg(x) AS mean, round(stddev_samp(x), 14) AS sd,
    quantile_cont(x, 0.025) AS q025, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.975) AS q975
FROM rates GROUP BY ALL
