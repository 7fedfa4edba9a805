-- uses: ordered_encounters
SELECT folder, layout, animal_tag, count(DISTINCT file_id)::INT AS n_files,
    count(DISTINCT e.cause)::INT AS n_causes, any_value(e.cause ORDER BY place) AS cause,
    n_causes > 0 AS dead_legacy, coalesce(NOT bool_or(contains(e.cause, 'cens')), false) AS dead_v2,
    max(seen_on) FILTER (status IS NOT NULL) AS last_seen
FROM ordered_encounters e GROUP BY folder, layout, animal_tag
