-- uses: exposure_counts
WITH years AS (
    SELECT study_id, unnest(range(min(yr), max(yr) + 1))::INT AS yr FROM exposure_counts GROUP BY study_id
), grid AS (
    SELECT dau_id, sex::INT AS sex, yr, mon::INT AS mon, study_id
    FROM herds JOIN years USING (study_id), range(1, 3) sexes(sex), range(1, 13) months(mon)
)
SELECT grid.*, coalesce(e.at_risk, 0) AS at_risk, wsi, wsi IS NULL AND e.at_risk IS NOT NULL AS blocks_fit
FROM grid LEFT JOIN exposure_counts e USING (dau_id, sex, yr, mon)
LEFT JOIN (FROM winter_index WHERE isfinite(wsi)) USING (dau_id, yr)
