-- Each survey's highest revision, with its verdict.
SELECT survey_id, revision, dau_id, yr, young, female, male, classified, CASE
    WHEN study_id IS NULL THEN 'no_herd'
    WHEN yr IS NULL THEN 'no_year'
    WHEN (young >= 0 AND female >= 0 AND male >= 0) IS NOT TRUE THEN 'bad_count'
    WHEN classified IS DISTINCT FROM young::BIGINT + female + male THEN 'bad_total'
    WHEN classified = 0 THEN 'empty'
    ELSE 'valid'
END AS verdict
FROM herd_surveys LEFT JOIN herds USING (dau_id)
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY revision DESC) = 1
