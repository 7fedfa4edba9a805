-- uses: estimate_terms
SELECT run_id, draw, kind, count(*) AS n_estimates, if(count(term) = count(*), sum(term), NULL) AS loglik
FROM estimate_terms GROUP BY ALL
