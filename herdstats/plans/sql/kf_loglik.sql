-- uses: scored_spells, run_draws
WITH spells AS (
    SELECT run_id, draw, died, if(count(s) = count(*), if(died, 1 - product(s), product(s)), NULL) AS p
    FROM scored_spells GROUP BY run_id, draw, animal_id, spell, died
)
SELECT run_id, draw, count(died) AS n_spells, count(*) FILTER (died) AS n_deaths,
    if(count(p) = count(died), coalesce(sum(if(p = 0, '-inf'::DOUBLE, ln(p))), 0), NULL) AS loglik
FROM run_draws LEFT JOIN spells USING (run_id, draw) WHERE model_family = 'kf' GROUP BY run_id, draw
