-- Every class of every herd-year of the population draws, with its size, rates and harvest.
-- uses: vital_rates, recruitment_rates, draw_nodes, harvest_totals
SELECT v.* EXCLUDE (node), first_yr, r, val AS n, harvested
FROM (SELECT *, concat('n//', dau_id, '/', yr, '//', age, '/', sex) AS node FROM vital_rates) v
JOIN recruitment_rates USING (run_id, draw, dau_id, yr) JOIN model_runs USING (run_id)
LEFT JOIN draw_nodes USING (run_id, draw, node) LEFT JOIN harvest_totals USING (dau_id, yr, age, sex)
