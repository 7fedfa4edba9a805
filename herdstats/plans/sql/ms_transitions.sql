-- uses: ms_monthly_rates
SELECT run_id, dau_id, sex, yr, mon, state::INT AS from_state, count(*)::INT AS n_draws,
    avg(if(state = 1, s, 0)) AS to_1, avg(if(state = 1, h, 0)) AS to_2, avg(if(state = 1, o, 0)) AS to_3,
    avg(if(state = 1, 0, 1)) AS to_4
FROM ms_monthly_rates, range(1, 5) states(state) WHERE s IS NOT NULL GROUP BY ALL
