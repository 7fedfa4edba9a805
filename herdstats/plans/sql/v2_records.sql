-- The 27-column records of both layouts that have capture coordinates.
-- uses: ordered_encounters, animal_fates
WITH captures AS (
    SELECT * REPLACE (1 AS status), capture_date AS date1 FROM ordered_encounters WHERE layout <> 'legacy'
    QUALIFY place = min(place) OVER (PARTITION BY folder, layout, animal_tag)
), seen AS (
    SELECT *, strftime(seen_on, '%m/%d/%Y') AS date1 FROM ordered_encounters WHERE layout <> 'legacy'
    QUALIFY place = min(place) OVER (PARTITION BY folder, layout, animal_tag, seen_on) AND status IS NOT NULL
), lone AS (
    SELECT folder, layout, animal_tag FROM seen GROUP BY ALL HAVING count(*) = 1
), parts AS (
    SELECT *, 1 AS part FROM captures
    UNION ALL SELECT *, 2 FROM captures SEMI JOIN lone USING (folder, layout, animal_tag)
    UNION ALL SELECT *, 3 FROM seen
), ordered AS (
    SELECT *, row_number() OVER (animal ORDER BY part, seen_on NULLS LAST) AS seq,
        part = 3 AND seq = count(*) OVER animal AS is_last
    FROM parts WINDOW animal AS (PARTITION BY folder, layout, animal_tag)
)
SELECT layout, folder, animal_tag AS id, seq::INT AS seq, animal_tag AS uniqueid, date1, species,
    animal_tag AS id1, freq AS frequency,
    CASE WHEN NOT (is_last AND dead_v2) THEN o.status WHEN f.cause LIKE '%ther%' THEN 3
        WHEN f.cause LIKE '%harv%' THEN 2 ELSE o.status END AS status,
    CASE WHEN part = 1 THEN o.cause WHEN NOT is_last THEN NULL
        WHEN f.cause LIKE '%cens%' OR f.cause IS NULL AND o.status = 1 THEN 'Alive' ELSE f.cause END AS fate,
    NULL::TEXT AS mortsigheard, unit_code AS capture_unit, NULL::TEXT AS monitoring_unit, age_class AS ageclass,
    sex, NULL::TEXT AS age, if(is_last, NOT dead_v2, NULL) AS censored, if(is_last, dead_v2, NULL) AS dead,
    NULL::TEXT AS fate_unit, NULL::TEXT AS weight, NULL::TEXT AS hoofgrowth, NULL::TEXT AS observer,
    NULL::TEXT AS dau, NULL::TEXT AS deathevidence, NULL::TEXT AS comments,
    if(part = 1, latitude, NULL) AS latitude, if(part = 1, longitude, NULL) AS longitude,
    CASE WHEN part = 1 THEN 'Deer Capture' WHEN is_last THEN 'Deer Mortality' ELSE 'Deer Monitoring'
    END AS collectiontype,
    NULL::TEXT AS source
FROM ordered o JOIN animal_fates f USING (folder, layout, animal_tag)
