-- uses: usable_estimates, recruitment_rates, population_totals, vital_rates
SELECT run_id, draw, estimate_id, kind, dau_id, yr,
    CASE kind WHEN 'n' THEN total WHEN 'mf' THEN mf WHEN 'yf' THEN r WHEN 's' THEN s WHEN 'h' THEN h ELSE o
    END AS predicted,
    (mean - predicted) * sqrt(tau) AS z
FROM usable_estimates JOIN recruitment_rates USING (dau_id, yr) JOIN population_totals USING (run_id, draw, dau_id, yr)
LEFT JOIN vital_rates USING (run_id, draw, dau_id, yr, age, sex)
