-- uses: sheet_encounters, animal_fates, sheet_dates
WITH audited AS (
    SELECT e.*, f.cause AS fate, if(layout = 'legacy', dead_legacy, dead_v2) AS dead, d.on_day AS captured_on,
        min(if(status = 0, seen_on, NULL)) OVER animal AS died_on, bool_or(status = 0) OVER animal AS found_dead
    FROM sheet_encounters e JOIN animal_fates f USING (folder, layout, animal_tag)
    LEFT JOIN sheet_dates d ON d.spelling = e.capture_date
    WHERE status IS NOT NULL WINDOW animal AS (PARTITION BY folder, layout, animal_tag)
), issues AS (
    SELECT folder, layout, animal_tag, unnest([
        if(species IN ('Mule Deer', 'White-tailed Deer'), NULL, 'species'),
        if(age_class IN ('yoy', 'juv', 'adult'), NULL, 'age_class'),
        if(sex IN ('f', 'm'), NULL, 'sex'),
        if(status IN (0, 1), NULL, 'code'),
        if(seen_on IS NULL, 'no_date', NULL),
        if(age_class = 'yoy' AND month(captured_on) IN (10, 11, 12, 1, 2, 3, 4), 'yoy_season', NULL),
        if(status = 1 AND seen_on > died_on, 'after_death', NULL),
        if(status = 0 AND fate IS NULL, 'death_without_cause', NULL),
        if(dead AND NOT found_dead, 'cause_without_death', NULL)
    ]) AS issue
    FROM audited
)
SELECT folder, layout, animal_tag, issue, count(*) AS n_rows FROM issues WHERE issue IS NOT NULL GROUP BY ALL
