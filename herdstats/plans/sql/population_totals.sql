-- uses: draw_classes
WITH years AS (
    SELECT run_id, draw, dau_id, yr, list(n ORDER BY age, sex) AS n FROM draw_classes GROUP BY ALL
)
SELECT run_id, draw, dau_id, yr, n[1] + n[2] AS young, n[3] + n[5] AS females, n[4] + n[6] AS males,
    young + females + males AS total,
    (young + 0.001) / nullif(females + 0.001, 0) AS yf, (males + 0.001) / nullif(females + 0.001, 0) AS mf
FROM years
