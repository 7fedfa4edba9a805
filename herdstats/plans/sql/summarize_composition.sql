-- The sd is cut to 14 places, since equal draws can differ here by the order of summation.
-- uses: composition_shares
WITH shares AS (
    SELECT run_id, dau_id, yr, unnest(['py', 'paf', 'pam', 'yf', 'mf']) AS kind, unnest([py, paf, pam, yf, mf]) AS x
    FROM composition_shares
)
SELECT run_id, dau_id, yr, kind, count(x) AS n_draws, avg(x) AS mean, round(stddev_samp(x), 14) AS sd,
    quantile_cont(x, 0.025) AS q025, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.975) AS q975
FROM shares GROUP BY ALL
