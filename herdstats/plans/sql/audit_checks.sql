-- uses: unit_herds
WITH deaths AS (
    SELECT animal_id, min(checked_on) AS died_on, first(status ORDER BY checked_on, check_id) AS death_status
    FROM collar_checks WHERE status IN (0, 2, 3) AND checked_on IS NOT NULL GROUP BY animal_id
), register AS (
    SELECT animal_id, true AS registered, sex, dau_id, captured_on, died_on, death_status
    FROM collar_animals LEFT JOIN unit_herds USING (unit_code) LEFT JOIN deaths USING (animal_id)
), issues AS (
    SELECT check_id, unnest([
        if(registered, NULL, 'no_animal'),
        if(checked_on IS NULL, 'no_date', NULL),
        if(status NOT BETWEEN 0 AND 3, 'code', NULL),
        if(registered AND coalesce(sex, 0) NOT IN (1, 2), 'no_sex', NULL),
        if(registered AND dau_id IS NULL, 'no_herd', NULL),
        if(checked_on < captured_on, 'before_capture', NULL),
        if(status = 1 AND checked_on > died_on, 'after_death', NULL),
        if(status IN (0, 2, 3) AND checked_on IS NOT NULL AND status <> death_status, 'cause_conflict', NULL)
    ]) AS issue, animal_id
    FROM collar_checks LEFT JOIN register USING (animal_id)
)
SELECT DISTINCT * FROM issues WHERE issue IS NOT NULL
