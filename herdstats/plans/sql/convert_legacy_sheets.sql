-- uses: ordered_encounters, animal_fates
WITH seen AS (
    FROM ordered_encounters WHERE layout = 'legacy' AND status IS NOT NULL
), doubled AS (
    FROM seen UNION ALL (FROM seen QUALIFY count(*) OVER (PARTITION BY folder, animal_tag) = 1)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY folder, animal_tag ORDER BY seen_on NULLS LAST, place) AS seq,
        seq = count(*) OVER (PARTITION BY folder, animal_tag) AS is_last
    FROM doubled
)
SELECT folder, animal_tag AS id, seq::INT AS seq, strftime(seen_on, '%m/%d/%Y') AS date, NULL::TEXT AS time,
    species, freq AS frequency,
    CASE WHEN is_last AND f.cause LIKE '%ther%' THEN 3 WHEN is_last AND f.cause LIKE '%harv%' THEN 2 ELSE status
    END AS status,
    NULL::TEXT AS fate, unit_code AS capture_unit, NULL::TEXT AS monitoring_unit, NULL::TEXT AS fate_unit,
    age_class AS ageclass, NULL::TEXT AS age, NULL::TEXT AS capture_type,
    if(is_last, NOT dead_legacy, NULL) AS censored, if(is_last, dead_legacy, NULL) AS dead, sex,
    NULL::TEXT AS weight, NULL::TEXT AS hoofgrowth, NULL::TEXT AS deathevidence,
    if(is_last, f.cause, NULL) AS cause_of_death, NULL::TEXT AS observer, NULL::TEXT AS region, NULL::TEXT AS dau,
    latitude, longitude,
    CASE WHEN seq = 1 THEN 'Deer Capture' WHEN is_last THEN 'Deer Mortality' ELSE 'Deer Monitoring'
    END AS collectiontype,
    NULL::TEXT AS comments, coalesce(freq, 'NA') || ' ( ' || animal_tag || ' )' AS frequency2
FROM ordered JOIN animal_fates f USING (folder, layout, animal_tag)
