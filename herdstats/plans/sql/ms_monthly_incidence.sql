-- uses: ms_monthly_rates
SELECT run_id, draw, dau_id, sex, yr, mon,
    if(s IS NULL, NULL, coalesce(product(s) OVER (
        PARTITION BY run_id, draw, dau_id, sex, yr ORDER BY mon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1)) AS alive_before,
    alive_before * h AS h_incidence, alive_before * o AS o_incidence
FROM ms_monthly_rates
