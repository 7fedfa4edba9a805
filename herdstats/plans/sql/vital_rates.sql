-- uses: draw_years, draw_nodes
WITH wanted AS (
    SELECT run_id, draw, dau_id, yr, age::INT AS age, sex::INT AS sex, CASE
        WHEN age = 2 AND model_variant LIKE '%sjS%' THEN concat('js_eff//', dau_id, '////')
        WHEN age = 2 AND model_variant LIKE '%tjS%' THEN concat('js_eff///', yr, '///')
        WHEN age = 3 AND model_variant LIKE '%saS%' THEN concat('as_eff//', dau_id, '////', sex)
        WHEN age = 3 AND model_variant LIKE '%taS%' THEN concat('as_eff///', yr, '///', sex)
    END AS node
    FROM draw_years, range(1, 4) ages(age), range(1, 3) sexes(sex) WHERE model_family = 'ipm'
), bases AS (
    SELECT run_id, draw, age, sex, list(val ORDER BY outcome) AS base FROM model_draws
    WHERE term = 'base' AND outcome IN (1, 2, 3) AND coalesce(dau_id, yr, mon) IS NULL AND isfinite(val) AND val > 0
    GROUP BY ALL HAVING count(*) = 3
), weights AS (
    SELECT *, base[1] * exp(coalesce(val, 0)) AS survive, survive + base[2] + base[3] AS total
    FROM wanted LEFT JOIN draw_nodes USING (run_id, draw, node) LEFT JOIN bases USING (run_id, draw, age, sex)
)
SELECT run_id, draw, dau_id, yr, age, sex,
    if(age = 1, 0, survive / total) AS s, if(age = 1, 0, base[2] / total) AS h, if(age = 1, 0, base[3] / total) AS o
FROM weights
