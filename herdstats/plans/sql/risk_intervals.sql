-- uses: encounter_histories
SELECT animal_id, yr, mon, study_id, dau_id, sex, coalesce(state, 1) AS to_state, state IS NULL AS filled,
    yr * 12 + mon - 1 - max(if(state IS NULL, NULL, yr * 12 + mon)) OVER (
        PARTITION BY animal_id ORDER BY yr, mon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_months
FROM encounter_histories QUALIFY gap_months IS NOT NULL
