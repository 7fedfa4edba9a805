WITH aged AS (
    SELECT DISTINCT check_id, animal_id, checked_on, age_class,
        year(checked_on + INTERVAL 3 MONTH) - year(captured_on + INTERVAL 3 MONTH) AS passed
    FROM collar_checks JOIN collar_animals USING (animal_id)
)
SELECT check_id, animal_id, checked_on, if(passed < 0, 0, passed)::INT AS octobers,
    CASE sign(list_position(['yoy', 'juv', 'adult'], aged.age_class) + octobers - 2)
        WHEN -1 THEN 'yoy' WHEN 0 THEN 'juv' WHEN 1 THEN 'adult' END AS age_class
FROM aged
