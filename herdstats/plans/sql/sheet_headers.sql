-- Every upload with its header, the id columns of its layout and its verdict.
-- uses: sheet_fields
WITH headed AS (
    SELECT s.* EXCLUDE (csv_text), h.fields AS header,
        ['Animal_ID', 'Freq', 'Unit', 'CaptureDate', 'COD', 'Latitude', 'Longitude', 'sex']
            [1:CASE s.layout WHEN 'legacy' THEN 5 WHEN 'v2' THEN 7 WHEN 'mixed' THEN 8 END] AS ids
    FROM collar_sheets s LEFT JOIN sheet_fields h ON h.file_id = s.file_id AND h.row_no = 0
)
SELECT *,
    list_filter(range(1, len(header) + 1), lambda i: list_contains(ids, header[i]) IS NOT TRUE) AS places,
    CASE
        WHEN NOT contains(file_name, 'csv') THEN 'not_csv'
        WHEN header IS NULL THEN 'empty'
        WHEN list_sort(list_filter(header, lambda h: list_contains(ids, h))) = list_sort(ids) THEN 'ok'
        ELSE 'bad_header'
    END AS verdict
FROM headed
