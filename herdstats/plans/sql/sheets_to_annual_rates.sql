-- uses: v2_records, sheet_dates, unit_herds
WITH checks AS (
    SELECT folder, layout, id, seq, coalesce(on_day, try_strptime(date1, '%m/%d/%Y')::DATE) AS checked_on,
        year(checked_on) * 12 + month(checked_on) - 1 AS occasion,
        CASE WHEN status = 2 THEN 2 WHEN dead OR status IN (0, 3) THEN 3 WHEN status = 1 THEN 1 END AS state
    FROM v2_records LEFT JOIN sheet_dates ON spelling = date1
    WHERE (on_day IS NOT NULL OR regexp_full_match(date1, '\d\d/\d\d/\d{4}'))
), spans AS (
    SELECT folder, layout, id, min(occasion) AS opening,
        coalesce(min(occasion) FILTER (state > 1), max(occasion)) AS closing,
        coalesce(first(state ORDER BY checked_on, seq) FILTER (state > 1), 1) AS ending
    FROM checks WHERE state IS NOT NULL AND year(checked_on) > 0 GROUP BY ALL
), intervals AS (
    SELECT dau_id, study_id, if(r.sex = 'f', 1, 2) AS sex, closing, ending,
        unnest(range(opening + 1, closing + 1)) AS occasion
    FROM spans JOIN v2_records r USING (folder, layout, id) JOIN unit_herds ON unit_code = capture_unit
    WHERE seq = 1 AND r.sex IN ('f', 'm')
), cells AS (
    SELECT dau_id, sex, study_id, occasion, (occasion // 12)::INT AS yr, count(*) AS n,
        count(*) FILTER (occasion = closing AND ending = 2) AS harvested,
        count(*) FILTER (occasion = closing AND ending = 3) AS other
    FROM intervals GROUP BY ALL
), months AS (
    SELECT *, coalesce(product((n - harvested - other) / n) OVER (
        PARTITION BY dau_id, sex, yr ORDER BY occasion ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 1) AS alive
    FROM cells
)
SELECT dau_id, sex, yr, study_id, count(*)::INT AS n_months, sum(n)::BIGINT AS at_risk,
    sum(harvested + other)::BIGINT AS deaths,
    if(n_months = 12, product((n - harvested - other) / n), NULL) AS s_annual,
    if(n_months = 12, sum(alive * harvested / n), NULL) AS h_annual,
    if(n_months = 12, sum(alive * other / n), NULL) AS o_annual
FROM months GROUP BY dau_id, sex, yr, study_id
