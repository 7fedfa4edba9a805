-- uses: exposure_counts
WITH months AS (
    SELECT *, coalesce(product(s) OVER (
        PARTITION BY dau_id, sex, yr ORDER BY mon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS alive
    FROM exposure_counts
)
SELECT dau_id, sex, yr, study_id, count(*)::INT AS n_months, sum(at_risk)::BIGINT AS at_risk,
    sum(harvested + other)::BIGINT AS deaths, if(n_months = 12, product(s), NULL) AS s_annual,
    if(n_months = 12, sum(alive * h), NULL) AS h_annual, if(n_months = 12, sum(alive * o), NULL) AS o_annual
FROM months GROUP BY dau_id, sex, yr, study_id
