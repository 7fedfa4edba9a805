-- uses: risk_intervals
WITH aged AS (
    SELECT i.*, least(3, list_position(['yoy', 'juv', 'adult'], age_class) + greatest(
        0, year(make_date(yr, mon, 1) + INTERVAL 3 MONTH) - year(captured_on + INTERVAL 3 MONTH)
    ))::INT AS age
    FROM risk_intervals i JOIN collar_animals USING (animal_id)
    WHERE captured_on IS NOT NULL AND age_class IN ('yoy', 'juv', 'adult')
)
SELECT study_id, age, sex, count(DISTINCT animal_id) AS n_animals, count(*) AS at_risk,
    count(*) FILTER (to_state = 2) AS harvested, count(*) FILTER (to_state = 3) AS other,
    count(*) FILTER (to_state = 1) / at_risk AS s, harvested / at_risk AS h, other / at_risk AS o
FROM aged GROUP BY study_id, age, sex
