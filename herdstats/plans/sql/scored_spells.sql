-- The intervals of every spell that a known-fate run scores, with each draw's survival in them.
-- uses: risk_intervals, kf_monthly_survival
WITH spells AS (
    SELECT *, yr * 12 + mon - gap_months AS spell, min(yr) OVER whole AS from_yr, max(yr) OVER whole AS to_yr,
        max(to_state) OVER whole > 1 AS died, count(*) OVER whole AS n_intervals
    FROM risk_intervals WINDOW whole AS (PARTITION BY animal_id, yr * 12 + mon - gap_months)
)
SELECT run_id, draw, animal_id, spell, died, n_intervals, yr, mon, s
FROM spells JOIN kf_monthly_survival USING (dau_id, sex, yr, mon) JOIN model_runs USING (run_id)
WHERE from_yr >= first_yr AND to_yr <= last_yr
