-- The logits of survival (a) and harvest (b) in every cell of every survival draw.
-- uses: draw_years, draw_nodes
WITH terms AS (
    SELECT run_id, draw, model_family, dau_id, sex::INT AS sex, yr, mon::INT AS mon, k, unnest([
        {node: concat('mu/', k, '/////', if(model_variant LIKE '%feSex%', sex, NULL)), weight: 1.0::DOUBLE},
        if(model_variant LIKE '%wsi%' AND k = 1, {node: 'wsi_eff/1/////', weight: wsi}, NULL),
        if(model_variant LIKE '%mreTime%', {node: concat('month_eff/', k, '//', yr, '/', mon, '//'), weight: 1}, NULL),
        if(model_variant LIKE '%dreSpace%', {node: concat('dau_eff/', k, '/', dau_id, '////'), weight: 1}, NULL)
    ], recursive := true)
    FROM draw_years LEFT JOIN (FROM winter_index WHERE isfinite(wsi)) USING (dau_id, yr),
        range(1, 3) sexes(sex), range(1, 13) months(mon), range(1, 3) outcomes(k)
    WHERE model_family = 'ms' OR model_family = 'kf' AND k = 1
), valued AS (
    SELECT *, weight * if(node LIKE 'mu/%' OR node LIKE 'wsi%', val, coalesce(val, 0)) AS term
    FROM terms LEFT JOIN draw_nodes USING (run_id, draw, node) WHERE node IS NOT NULL
)
SELECT run_id, draw, dau_id, sex, yr, mon, model_family,
    if(count(term) = count(*), sum(term) FILTER (k = 1), NULL) AS a,
    if(count(term) = count(*), sum(term) FILTER (k = 2), NULL) AS b
FROM valued GROUP BY ALL
