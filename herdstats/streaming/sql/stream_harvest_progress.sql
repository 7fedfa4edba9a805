-- uses: accepted_reports
SELECT dau_id, yr, sum(if(sex = 1, harvested, 0))::BIGINT AS females, sum(if(sex = 2, harvested, 0))::BIGINT AS males,
    count(*) AS n_reports, (any_value(n_units) - count(DISTINCT unit_code))::INT AS units_missing,
    count(DISTINCT (age, sex)) = 4 AS complete
FROM accepted_reports JOIN (SELECT dau_id, count(*) AS n_units FROM game_units GROUP BY dau_id) USING (dau_id)
GROUP BY dau_id, yr
