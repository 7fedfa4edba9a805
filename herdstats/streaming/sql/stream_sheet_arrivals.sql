-- uses: sheet_encounters
SELECT file_id, row_no, col_no, folder, layout, animal_tag, seen_on, status, cause
FROM sheet_encounters WHERE status IS NOT NULL
