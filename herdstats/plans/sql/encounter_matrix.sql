-- uses: encounter_histories, occasion_calendar
WITH animals AS (
    SELECT animal_id, study_id, dau_id, sex, min(occ) AS first_occ, max(occ) AS last_occ, max(state) > 1 AS died,
        row_number() OVER (PARTITION BY study_id ORDER BY animal_id) AS ind
    FROM encounter_histories JOIN occasion_calendar USING (study_id, yr, mon)
    GROUP BY animal_id, study_id, dau_id, sex
), indexed AS (
    SELECT dau_id, row_number() OVER (PARTITION BY study_id ORDER BY dau_id)::INT AS dau_index FROM herds
)
SELECT animal_id, a.study_id, ind, dau_index, a.sex, first_occ, last_occ,
    list(if(died AND occ > last_occ, 4, state) ORDER BY occ) AS eh
FROM animals a JOIN indexed USING (dau_id) JOIN occasion_calendar USING (study_id)
LEFT JOIN encounter_histories USING (animal_id, yr, mon)
GROUP BY ALL
