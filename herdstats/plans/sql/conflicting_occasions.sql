-- uses: ordered_encounters
SELECT folder, layout, animal_tag, seen_on, count(*)::INT AS n_rows, count(DISTINCT file_id)::INT AS n_files,
    first(file_id ORDER BY place) AS kept_file_id, first(status ORDER BY place) AS kept_status,
    kept_status IS NULL AS hidden, bool_or(status = 1) AND bool_or(status = 0) AS alive_and_dead
FROM ordered_encounters WHERE seen_on IS NOT NULL
GROUP BY folder, layout, animal_tag, seen_on HAVING count(DISTINCT coalesce(status, -1)) > 1
