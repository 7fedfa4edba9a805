-- uses: risk_intervals, ms_monthly_rates, run_draws
WITH scored AS (
    SELECT run_id, draw, to_state, [s, h, o][to_state] AS p
    FROM risk_intervals JOIN ms_monthly_rates USING (dau_id, sex, yr, mon)
)
SELECT run_id, draw, count(to_state) AS n_intervals, count(*) FILTER (to_state = 2) AS n_harvested,
    count(*) FILTER (to_state = 3) AS n_other,
    if(count(p) = n_intervals, coalesce(sum(if(p = 0, '-inf'::DOUBLE, ln(p))), 0), NULL) AS loglik
FROM run_draws LEFT JOIN scored USING (run_id, draw) WHERE model_family = 'ms' GROUP BY run_id, draw
