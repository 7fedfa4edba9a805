-- uses: risk_intervals
SELECT dau_id, sex, yr, mon, study_id, count(*) AS at_risk, count(*) FILTER (to_state = 1) AS survived,
    count(*) FILTER (to_state = 2) AS harvested, count(*) FILTER (to_state = 3) AS other,
    count(*) FILTER (filled) AS n_filled, survived / at_risk AS s, harvested / at_risk AS h, other / at_risk AS o
FROM risk_intervals GROUP BY dau_id, sex, yr, mon, study_id
