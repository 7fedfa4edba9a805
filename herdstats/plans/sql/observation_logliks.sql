-- Each observation's whole part of each draw's log-likelihood, from which the predictive scores follow.
-- uses: scored_spells, risk_intervals, ms_monthly_rates, survey_terms, harvest_terms, estimate_terms
WITH chances AS (
    SELECT run_id, draw, animal_id, if(died, 1 - product(s), product(s)) AS p
    FROM scored_spells GROUP BY run_id, draw, animal_id, spell, died
    UNION ALL
    SELECT run_id, draw, animal_id, [s, h, o][to_state]
    FROM risk_intervals JOIN ms_monthly_rates USING (dau_id, sex, yr, mon)
)
SELECT run_id, draw, concat('animal ', animal_id) AS observation, sum(if(p = 0, '-inf'::DOUBLE, ln(p))) AS loglik
FROM chances GROUP BY ALL
UNION ALL SELECT run_id, draw, concat('survey ', survey_id), term FROM survey_terms
UNION ALL SELECT run_id, draw, concat('estimate ', estimate_id), term FROM estimate_terms
UNION ALL SELECT run_id, draw, concat_ws(' ', 'harvest', dau_id, yr, age, sex), term FROM harvest_terms
WHERE harvested IS NOT NULL
