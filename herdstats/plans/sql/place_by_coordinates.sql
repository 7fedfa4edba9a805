-- uses: v2_records, unit_herds
WITH captures AS (
    SELECT folder, layout, id AS animal_tag, capture_unit, dau_id, study_id, radians(latitude) AS north,
        radians(longitude) AS east, abs(latitude) <= 90 AND abs(longitude) <= 180 AS has_site
    FROM v2_records LEFT JOIN unit_herds ON capture_unit = unit_code WHERE seq = 1
), distances AS (
    SELECT a.folder, a.layout, a.animal_tag, b.dau_id, b.study_id, 2 * 6371 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    ))) AS km
    FROM captures a JOIN captures b ON a.dau_id IS NULL AND b.dau_id IS NOT NULL AND a.has_site AND b.has_site
    QUALIFY km <= min(km) OVER (PARTITION BY a.folder, a.layout, a.animal_tag) + 0.000001
)
SELECT folder, layout, animal_tag, capture_unit, min(d.dau_id) AS dau_id, arg_min(d.study_id, d.dau_id) AS study_id,
    min(km) AS distance_km
FROM captures c LEFT JOIN distances d USING (folder, layout, animal_tag) WHERE c.dau_id IS NULL GROUP BY ALL
