-- uses: accepted_reports
SELECT dau_id, yr, age, sex, study_id, sum(harvested)::BIGINT AS harvested, count(*) AS n_reports
FROM accepted_reports GROUP BY ALL
