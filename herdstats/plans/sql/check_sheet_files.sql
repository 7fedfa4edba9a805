-- uses: sheet_fields, sheet_headers, sheet_dates
WITH lines AS (
    SELECT file_id, any_value(len(places))::INT AS n_columns, (count(*) - 1)::INT AS n_rows,
        count(*) FILTER (len(fields) <> len(header))::INT AS n_ragged,
        count(*) FILTER (fields[list_position(header, 'Animal_ID')] IS NULL)::INT AS n_untagged
    FROM sheet_headers JOIN sheet_fields USING (file_id) WHERE verdict = 'ok' GROUP BY file_id
), dated AS (
    SELECT file_id, count(*) AS n_dated, min(on_day) AS first_date, max(on_day) AS last_date
    FROM (SELECT file_id, unnest(header) AS spelling FROM sheet_headers WHERE verdict = 'ok')
    JOIN sheet_dates USING (spelling) GROUP BY file_id
)
SELECT file_id, verdict, n_rows, n_ragged, n_untagged, n_columns,
    (n_columns - coalesce(n_dated, 0))::INT AS n_undated, first_date, last_date
FROM sheet_headers LEFT JOIN lines USING (file_id) LEFT JOIN dated USING (file_id)
