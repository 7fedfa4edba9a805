-- uses: unit_herds
WITH usable AS (
    SELECT animal_id, study_id, dau_id, sex, check_id, checked_on, status,
        year(checked_on) * 12 + month(checked_on) - 1 AS occasion
    FROM collar_animals JOIN unit_herds USING (unit_code) JOIN collar_checks USING (animal_id)
    WHERE checked_on IS NOT NULL AND status BETWEEN 0 AND 3 AND sex IN (1, 2)
), spans AS (
    SELECT animal_id, study_id, dau_id, sex, min(occasion) AS opening, max(occasion) AS last_heard,
        min(occasion) FILTER (status <> 1) AS died,
        first(status ORDER BY checked_on, check_id) FILTER (status <> 1) AS death_status
    FROM usable GROUP BY ALL
), months AS (
    SELECT *, unnest(range(opening, coalesce(died, last_heard) + 1)) AS occasion FROM spans
)
SELECT animal_id, (occasion // 12)::INT AS yr, (occasion % 12 + 1)::INT AS mon, study_id, dau_id, sex,
    if(occasion = died, if(death_status = 2, 2, 3), heard) AS state, (state = 1)::INT AS alive
FROM months LEFT JOIN (SELECT DISTINCT animal_id, occasion, 1 AS heard FROM usable) USING (animal_id, occasion)
