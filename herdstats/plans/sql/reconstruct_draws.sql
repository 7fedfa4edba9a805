-- uses: draw_classes, recruitment_rates
WITH RECURSIVE steps AS (
    SELECT run_id, draw, dau_id, c.yr, any_value(following_year.r) AS r,
        list(harvested ORDER BY age, sex) AS taken, list(1 - o ORDER BY age, sex) AS kept
    FROM draw_classes c JOIN recruitment_rates following_year USING (run_id, draw, dau_id)
    WHERE following_year.yr = c.yr + 1 GROUP BY ALL HAVING count(harvested + o + following_year.r) = 4
), path AS (
    SELECT run_id, draw, dau_id, yr, list(c.n ORDER BY age, sex) AS n
    FROM draw_classes c WHERE yr = first_yr GROUP BY ALL HAVING count(c.n) = 6
    UNION ALL
    SELECT run_id, draw, dau_id, yr + 1, [
        0.5 * r * (n[3] + n[5] - taken[5]) * kept[5], 0.5 * r * (n[3] + n[5] - taken[5]) * kept[5],
        (n[1] - taken[3]) * kept[3], (n[2] - taken[4]) * kept[4],
        (n[3] + n[5] - taken[5]) * kept[5], (n[4] + n[6] - taken[6]) * kept[6]
    ]
    FROM path JOIN steps USING (run_id, draw, dau_id, yr)
)
SELECT run_id, draw, dau_id, yr, (i // 2 + 1)::INT AS age, (i % 2 + 1)::INT AS sex, p.n[i + 1] AS n,
    p.n[i + 1] < 0 AS negative
FROM path p, range(6) classes(i)
