-- Each herd's six sizes year by year under the prior rates, with the harvest and rates that led to them.
-- uses: harvest_totals, prior_rate_logits
WITH RECURSIVE steps AS (
    SELECT dau_id, yr, list(harvested ORDER BY t.age, t.sex) AS taken, list(1 - o ORDER BY t.age, t.sex) AS kept,
        any_value(p.mean) AS r
    FROM harvest_totals t JOIN prior_rate_logits USING (study_id, age, sex) JOIN rate_priors p USING (study_id)
    WHERE p.kind = 'r' AND p.age = 3 AND p.sex = 1 AND isfinite(p.mean) AND p.mean > 0
    GROUP BY ALL HAVING count(*) = 4
), path AS (
    SELECT dau_id, first_yr AS yr, [fawn_f, fawn_m, juv_f, juv_m, adult_f, adult_m] AS n
    FROM herds WHERE isfinite(fawn_f + fawn_m + juv_f + juv_m + adult_f + adult_m)
    UNION ALL
    SELECT dau_id, yr + 1, [
        0.5 * r * (n[3] + n[5] - taken[3]) * kept[3], 0.5 * r * (n[3] + n[5] - taken[3]) * kept[3],
        (n[1] - taken[1]) * kept[1], (n[2] - taken[2]) * kept[2],
        (n[3] + n[5] - taken[3]) * kept[3], (n[4] + n[6] - taken[4]) * kept[4]
    ]
    FROM path JOIN steps USING (dau_id, yr)
)
SELECT * FROM path LEFT JOIN (SELECT * REPLACE (yr + 1 AS yr) FROM steps) USING (dau_id, yr)
