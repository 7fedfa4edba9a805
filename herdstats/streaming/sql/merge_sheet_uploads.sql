-- uses: convert_legacy_sheets, v2_records, sheet_encounters
WITH records AS (
    SELECT folder, 'legacy' AS layout, id AS animal_tag, seq, date AS record_date, status, cause_of_death AS cause,
        dead, censored, collectiontype
    FROM convert_legacy_sheets
    UNION ALL SELECT folder, layout, id, seq, date1, status, fate, dead, censored, collectiontype FROM v2_records
), touched AS (
    SELECT e.folder, e.layout, animal_tag, max(year(make_timestamp(epoch_us(uploaded_at))))::INT AS batch_yr
    FROM sheet_encounters e JOIN collar_sheets USING (file_id) GROUP BY ALL
)
SELECT * FROM records JOIN touched USING (folder, layout, animal_tag)
