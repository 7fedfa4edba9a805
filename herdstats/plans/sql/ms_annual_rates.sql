-- uses: ms_monthly_rates, ms_monthly_incidence
SELECT run_id, draw, dau_id, sex, yr, count(s)::INT AS n_months, if(count(s) = 12, product(s), NULL) AS s_annual,
    if(count(s) = 12, sum(h_incidence), NULL) AS h_annual, if(count(s) = 12, sum(o_incidence), NULL) AS o_annual
FROM ms_monthly_rates JOIN ms_monthly_incidence USING (run_id, draw, dau_id, sex, yr, mon) GROUP BY ALL
