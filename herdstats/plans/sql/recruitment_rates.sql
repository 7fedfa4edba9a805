-- uses: draw_years, draw_nodes
WITH wanted AS (
    SELECT run_id, draw, dau_id, yr, CASE
        WHEN model_variant LIKE '%sR%' THEN concat('r_eff//', dau_id, '////')
        WHEN model_variant LIKE '%tR%' THEN concat('r_eff///', yr, '///')
    END AS node
    FROM draw_years WHERE model_family = 'ipm'
)
SELECT run_id, draw, dau_id, yr, exp(r_mu + coalesce(val, 0)) AS r
FROM wanted LEFT JOIN draw_nodes USING (run_id, draw, node)
LEFT JOIN (SELECT run_id, draw, val AS r_mu FROM draw_nodes WHERE node = 'r_mu//////') USING (run_id, draw)
