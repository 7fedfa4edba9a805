-- uses: sheet_fields, sheet_headers
WITH named AS (
    SELECT s.*, l.row_no, l.fields, list_transform(ids, lambda id: fields[list_position(header, id)]) AS v
    FROM sheet_headers s JOIN sheet_fields l USING (file_id)
    WHERE verdict = 'ok' AND row_no > 0
)
SELECT file_id, row_no, folder, file_name, layout,
    v[1] AS animal_tag, v[2] AS freq, v[3] AS unit_code, v[4] AS capture_date, v[5] AS cod,
    if(regexp_full_match(v[6], '[ 0-9.+-]+'), try_cast(v[6] AS DOUBLE), NULL) AS latitude,
    if(regexp_full_match(v[7], '[ 0-9.+-]+'), try_cast(v[7] AS DOUBLE), NULL) AS longitude,
    if(layout = 'mixed', v[8], sex) AS sex,
    list_transform(places, lambda i: header[i]) AS headers,
    list_transform(places, lambda i: fields[i]) AS codes
FROM named
