-- uses: sheet_encounters
WITH RECURSIVE lines AS (
    SELECT DISTINCT folder, layout, animal_tag, lower(trim(animal_tag, ' ')) AS tag, freq, capture_date
    FROM sheet_encounters
), links AS (
    SELECT DISTINCT folder, layout, a.animal_tag, b.animal_tag AS other
    FROM lines a JOIN lines b USING (folder, layout, freq, capture_date)
    WHERE a.animal_tag <> b.animal_tag AND list_bool_or(list_transform(
        range(length(a.tag) + 1), lambda same: left(a.tag, same) = left(b.tag, same) AND (
            substr(a.tag, same + 2) IN (substr(b.tag, same + 2), substr(b.tag, same + 1))
            OR substr(a.tag, same + 1) = substr(b.tag, same + 2)
        )
    ))
), reached AS (
    SELECT folder, layout, animal_tag, animal_tag AS other FROM lines
    UNION
    SELECT r.folder, r.layout, r.animal_tag, l.other
    FROM reached r JOIN links l ON (l.folder, l.layout, l.animal_tag) = (r.folder, r.layout, r.other)
)
SELECT folder, layout, animal_tag, min(other) AS class_tag, count(*) AS class_size, count(links.other) AS n_links
FROM reached LEFT JOIN links USING (folder, layout, animal_tag, other) GROUP BY ALL
