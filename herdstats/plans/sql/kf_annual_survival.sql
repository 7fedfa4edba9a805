-- uses: kf_monthly_survival
SELECT run_id, draw, dau_id, sex, yr, count(s)::INT AS n_months,
    if(count(s) = 12, product(s ORDER BY mon), NULL) AS s_annual
FROM kf_monthly_survival GROUP BY ALL
