-- uses: check_population_inputs, harvest_totals, initial_sizes, usable_estimates
WITH bundled AS (
    SELECT study_id, first_yr, last_yr, dau_id,
        row_number() OVER (PARTITION BY study_id, first_yr, last_yr ORDER BY dau_id)::INT AS dau_index
    FROM check_population_inputs WHERE ready
), by_herd AS (
    SELECT dau_id, 'n1' AS array_name, age, sex, assumed AS val FROM initial_sizes
    UNION ALL BY NAME
    SELECT dau_id, 'harv' AS array_name, yr, age, sex, harvested::DOUBLE AS val FROM harvest_totals
    UNION ALL BY NAME
    SELECT dau_id, kind || if(kind IN ('h', 'o'), 'mdat', 'dat') AS array_name, yr, mean AS val, tau, estimate_id,
        if(kind IN ('s', 'h', 'o'), age, NULL) AS age, if(kind IN ('s', 'h', 'o'), sex, NULL) AS sex
    FROM usable_estimates
), entries AS (
    SELECT *, yr - first_yr + 1 AS yr_index FROM by_herd JOIN bundled USING (dau_id)
    WHERE array_name = 'n1' OR yr BETWEEN first_yr AND last_yr
    UNION ALL BY NAME
    SELECT study_id, first_yr, last_yr, 'mean' || kind AS array_name, age, sex, mean AS val, tau
    FROM rate_priors JOIN bundled USING (study_id)
    WHERE dau_index = 1 AND (kind = 'r' AND age = 3 AND sex = 1 OR kind IN ('s', 'h', 'o') AND age IN (2, 3) AND sex IN (1, 2))
)
SELECT study_id, first_yr, last_yr, array_name,
    row_number() OVER (
        PARTITION BY study_id, first_yr, last_yr, array_name ORDER BY dau_index, yr_index, age, sex, estimate_id
    ) AS row_no,
    dau_index, yr_index, age, sex, val, tau
FROM entries
