-- uses: read_sheets, sheet_encounters
WITH dropped AS (
    SELECT file_id, animal_tag, folder, layout, count(*)::INT AS n_rows
    FROM read_sheets ANTI JOIN sheet_encounters USING (file_id, animal_tag)
    WHERE animal_tag IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (
    FROM sheet_encounters e WHERE e.folder = d.folder AND e.layout = d.layout AND e.animal_tag = d.animal_tag
) AS kept_elsewhere
FROM dropped d
