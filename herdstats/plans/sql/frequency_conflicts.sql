-- uses: unit_herds
WITH collars AS (
    SELECT animal_id, frequency, study_id, captured_on, greatest(captured_on, heard) AS on_air_to
    FROM collar_animals LEFT JOIN unit_herds USING (unit_code) LEFT JOIN (
        SELECT animal_id, max(checked_on) AS heard FROM collar_checks WHERE status BETWEEN 0 AND 3 GROUP BY animal_id
    ) USING (animal_id)
    WHERE frequency IS NOT NULL AND captured_on IS NOT NULL
), pairs AS (
    SELECT a.animal_id, a.study_id = b.study_id AS same_study,
        greatest(a.captured_on, b.captured_on) - a.captured_on AS first_day,
        least(a.on_air_to, b.on_air_to) - a.captured_on AS last_day
    FROM collars a JOIN collars b USING (frequency) WHERE a.animal_id <> b.animal_id AND first_day <= last_day
)
SELECT collars.*, count(first_day) AS n_overlaps,
    if(study_id IS NULL, NULL, count(*) FILTER (same_study)) AS n_in_study,
    list_unique(flatten(list(range(first_day, last_day + 1))))::INT AS shared_days
FROM collars LEFT JOIN pairs USING (animal_id) GROUP BY animal_id, frequency, study_id, captured_on, on_air_to
