-- The stable shares by power iteration, and the elasticities from those and the reproductive values.
-- uses: recruitment_rates, vital_rates
WITH yearly AS (
    SELECT run_id, draw, dau_id, r, j.h AS h2, j.o AS o2, a.h AS h3, a.o AS o3
    FROM recruitment_rates JOIN vital_rates j USING (run_id, draw, dau_id, yr)
    JOIN vital_rates a USING (run_id, draw, dau_id, yr, sex)
    WHERE sex = 1 AND j.age = 2 AND a.age = 3
), means AS (
    SELECT run_id, draw, dau_id, avg(COLUMNS('^(r|[ho][23])$')) FROM yearly GROUP BY run_id, draw, dau_id
    HAVING bool_and(isfinite(yearly.r + yearly.h2 + yearly.o2 + yearly.h3 + yearly.o3) IS TRUE)
), vectors AS (
    SELECT *, list_reduce(
        list_transform(range(300), lambda step: [1, 1, 1]::DOUBLE[]),
        lambda w, step: [r / 2, (w[1] - h2 * w[2]) * (1 - o2) / ((w[2] + (1 - h3) * w[3]) * (1 - o3)), 1]
    ) AS w, (w[2] + 1 - h3) * (1 - o3) AS growth,
    (1 - o3) / (growth + h2 * (1 - o2)) AS juvenile_value,
    juvenile_value * (1 - o2) * w[1] + growth * juvenile_value * w[2] + (1 - h3) * (1 - o3) AS total_value
    FROM means
)
SELECT run_id, draw, dau_id, growth,
    w[1] / list_sum(w) AS fawn_share, w[2] / list_sum(w) AS juv_share, w[3] / list_sum(w) AS adult_share,
    juvenile_value * (1 - o2) * w[1] / total_value AS e_r,
    -h2 * juvenile_value * w[2] * (1 - o2) / total_value AS e_h2,
    -o2 * juvenile_value * (w[1] - h2 * w[2]) / total_value AS e_o2,
    -h3 * (1 - o3) / total_value AS e_h3,
    -o3 * (w[2] + 1 - h3) / total_value AS e_o3
FROM (SELECT DISTINCT run_id, draw, dau_id FROM yearly) LEFT JOIN vectors USING (run_id, draw, dau_id)
