-- Encounters with their place in input order.
-- uses: sheet_encounters
SELECT e.*, row_number() OVER (ORDER BY file_name, col_no, row_no, file_id) AS place
FROM sheet_encounters e JOIN collar_sheets USING (file_id)
