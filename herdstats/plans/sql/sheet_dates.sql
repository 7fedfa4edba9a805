-- Every field of any upload that reads as a date, and that date.
-- uses: sheet_fields
SELECT spelling, try_strptime(translate(spelling, '.-X', '//'), '%m/%d/%Y')::DATE AS on_day
FROM (SELECT DISTINCT unnest(fields) AS spelling FROM sheet_fields)
WHERE regexp_full_match(replace(spelling, 'X', ''), '\d{1,2}[/.-]\d{1,2}[/.-]\d{4}') AND year(on_day) > 0
