-- uses: reconstruct_population, harvest_totals, composition_counts, observed_annual_rates, usable_estimates
SELECT dau_id, yr, herds.study_id, reconstructed, harvested, yf, mf, doe_survival, buck_survival, field_total
FROM (SELECT dau_id, yr, sum(n) AS reconstructed FROM reconstruct_population GROUP BY ALL) JOIN herds USING (dau_id)
LEFT JOIN (SELECT dau_id, yr, sum(harvested)::BIGINT AS harvested FROM harvest_totals GROUP BY ALL HAVING count(*) = 4)
    USING (dau_id, yr)
LEFT JOIN composition_counts USING (dau_id, yr)
LEFT JOIN (SELECT dau_id, yr, s_annual AS doe_survival FROM observed_annual_rates WHERE sex = 1) USING (dau_id, yr)
LEFT JOIN (SELECT dau_id, yr, s_annual AS buck_survival FROM observed_annual_rates WHERE sex = 2) USING (dau_id, yr)
LEFT JOIN (
    SELECT dau_id, yr, sum(tau * mean) / sum(tau) AS field_total FROM usable_estimates WHERE kind = 'n' GROUP BY ALL
) USING (dau_id, yr)
