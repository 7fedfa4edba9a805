-- uses: read_sheets, sheet_dates
WITH cells AS (
    SELECT *, generate_subscripts(headers, 1)::INT AS col_no, unnest(headers) AS spelling, unnest(codes) AS code
    FROM read_sheets WHERE animal_tag IS NOT NULL
), coded AS (
    SELECT *, if(regexp_full_match(code, ' *[0-9]{1,9} *'), try_cast(code AS INT), NULL) AS code_no,
        CASE code_no WHEN 0 THEN NULL WHEN 10 THEN 1 WHEN 11 THEN 0 ELSE code_no END AS status
    FROM cells
)
SELECT file_id, row_no, col_no, c.folder, c.layout, animal_tag, on_day AS seen_on, status, lower(cod) AS cause,
    freq, unit_code, capture_date, species, age_class, c.sex, latitude, longitude
FROM coded c JOIN collar_sheets USING (file_id) LEFT JOIN sheet_dates USING (spelling)
QUALIFY count(status) OVER (PARTITION BY file_id, animal_tag) > 0
