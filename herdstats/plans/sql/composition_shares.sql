-- uses: draw_years, draw_nodes
WITH terms AS (
    SELECT run_id, draw, dau_id, yr, k, unnest([
        concat('mu/', k, '/////'),
        if(model_variant LIKE '%dD%', concat('dau_eff/', k, '/', dau_id, '////'), NULL),
        if(model_variant LIKE '%tT%', concat('yr_eff/', k, '//', yr, '///'), NULL)
    ]) AS node
    FROM draw_years, range(1, 3) outcomes(k) WHERE model_family = 'comp'
), odds AS (
    SELECT run_id, draw, dau_id, yr, sum(val) FILTER (k = 1) AS a, sum(val) FILTER (k = 2) AS b,
        if(count(val) FILTER (node LIKE 'mu/%') = 2, greatest(a, b, 0), NULL) AS top,
        exp(a - top) + exp(b - top) + exp(-top) AS total
    FROM terms LEFT JOIN draw_nodes USING (run_id, draw, node) GROUP BY run_id, draw, dau_id, yr
)
SELECT run_id, draw, dau_id, yr, exp(a - top) / total AS py, exp(b - top) / total AS paf, exp(-top) / total AS pam,
    py / nullif(paf, 0) AS yf, pam / nullif(paf, 0) AS mf
FROM odds
