-- uses: survival_logits
WITH odds AS (
    SELECT *, greatest(a, b, 0) AS top, exp(a - top) + exp(b - top) + exp(-top) AS total
    FROM survival_logits WHERE model_family = 'ms'
)
SELECT run_id, draw, dau_id, sex, yr, mon, exp(a - top) / total AS s, exp(b - top) / total AS h, exp(-top) / total AS o
FROM odds
