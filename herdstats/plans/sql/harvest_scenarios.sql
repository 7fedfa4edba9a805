-- uses: prior_paths
WITH RECURSIVE path AS (
    SELECT dau_id, pct::INT AS harvest_pct, yr, 0 AS ahead, n,
        list_transform(taken, lambda t: t * pct / 100) AS taken, kept, r
    FROM prior_paths, range(0, 151, 50) scenarios(pct)
    QUALIFY yr = max(yr) OVER (PARTITION BY dau_id) AND yr > min(yr) OVER (PARTITION BY dau_id)
    UNION ALL
    SELECT dau_id, harvest_pct, yr + 1, ahead + 1, [
        0.5 * r * (n[3] + n[5] - taken[3]) * kept[3], 0.5 * r * (n[3] + n[5] - taken[3]) * kept[3],
        (n[1] - taken[1]) * kept[1], (n[2] - taken[2]) * kept[2],
        (n[3] + n[5] - taken[3]) * kept[3], (n[4] + n[6] - taken[4]) * kept[4]
    ], taken, kept, r
    FROM path WHERE ahead < 3
)
SELECT dau_id, harvest_pct, yr, n[1] + n[2] AS young, n[3] + n[5] AS females, n[4] + n[6] AS males,
    list_sum(n) AS total, bool_or(list_min(n) < 0) OVER (PARTITION BY dau_id, harvest_pct ORDER BY yr) AS collapsed
FROM path WHERE ahead > 0
