-- uses: risk_intervals
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY yr, mon)::INT AS month_no FROM risk_intervals
), counted AS (
    SELECT study_id, sex, month_no, count(*) AS at_risk, count(*) FILTER (to_state = 2) AS harvested,
        count(*) FILTER (to_state = 3) AS other
    FROM numbered GROUP BY ALL
), curves AS (
    SELECT *, coalesce(product((at_risk - harvested - other) / at_risk) OVER (
        PARTITION BY study_id, sex ORDER BY month_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS alive
    FROM counted
)
SELECT * EXCLUDE (alive), alive * (at_risk - harvested - other) / at_risk AS survival,
    sum(alive * harvested / at_risk) OVER curve AS cum_harvest, sum(alive * other / at_risk) OVER curve AS cum_other
FROM curves WINDOW curve AS (PARTITION BY study_id, sex ORDER BY month_no)
