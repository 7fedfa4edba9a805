-- uses: survey_terms, run_draws
SELECT run_id, draw, count(classified) AS n_surveys, coalesce(sum(classified), 0)::BIGINT AS n_animals,
    if(count(term) = n_surveys, coalesce(sum(term), 0), NULL) AS loglik
FROM run_draws LEFT JOIN survey_terms USING (run_id, draw) WHERE model_family = 'comp' GROUP BY run_id, draw
