-- uses: harvest_terms
SELECT run_id, draw, dau_id, count(harvested)::INT AS n_cells, count(*) FILTER (spared < 0)::INT AS n_impossible,
    if(count(term) = count(harvested), coalesce(sum(term), 0), NULL) AS loglik
FROM harvest_terms GROUP BY ALL
