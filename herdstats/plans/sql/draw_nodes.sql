-- The finite values of the draws. A node is spelt as its term and six indexes, with nulls left empty.
SELECT run_id, draw, concat(term, '/', outcome, '/', dau_id, '/', yr, '/', mon, '/', age, '/', sex) AS node,
    if(isfinite(val), val, NULL) AS val
FROM model_draws
