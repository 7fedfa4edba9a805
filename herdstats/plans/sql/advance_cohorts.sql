-- uses: draw_classes
WITH last_year AS (
    SELECT run_id, draw, dau_id, yr + 1 AS yr, same.age, sex, same.o,
        younger.n + if(same.age = 3, same.n, 0) - same.harvested AS remaining
    FROM draw_classes same JOIN draw_classes younger USING (run_id, draw, dau_id, yr, sex)
    WHERE younger.age = same.age - 1
)
SELECT * EXCLUDE (o), remaining * (1 - o) AS expected, abs(remaining * o * (1 - o) + 0.001) AS variance
FROM last_year SEMI JOIN draw_classes USING (run_id, yr)
