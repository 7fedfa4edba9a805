-- Every non-empty line of every upload as a list of fields; line 0 is the header.
WITH split AS (
    SELECT file_id, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines
    FROM collar_sheets
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM split
)
SELECT file_id, row_no::INT AS row_no, list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(nullif(if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f), ''), 'NA')
) AS fields
FROM numbered
