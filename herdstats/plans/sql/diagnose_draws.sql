-- The normal quantile is found by Newton's method, with the error function as its power series.
WITH RECURSIVE chains AS (
    SELECT {run_id: run_id, term: term, outcome: outcome, dau_id: dau_id, yr: yr, mon: mon, age: age, sex: sex} AS node,
        draw, if(isfinite(val), val, NULL) AS x
    FROM model_draws
), ordered AS (
    SELECT *, row_number() OVER (chain ORDER BY draw) AS place, count(*) OVER chain AS n_draws
    FROM chains WHERE x IS NOT NULL WINDOW chain AS (PARTITION BY node)
), ranked AS (
    SELECT node, place, n_draws // 2 AS n, place > n_draws // 2 AS half,
        (rank() OVER (PARTITION BY node ORDER BY x) + (count(*) OVER (PARTITION BY node, x) - 1) / 2 - 0.375)
            / (2 * (n_draws // 2) + 0.25) AS p
    FROM ordered WHERE place <= n_draws // 2 OR place > n_draws - n_draws // 2
), newton AS (
    SELECT DISTINCT p, 0 AS step, 0::DOUBLE AS z FROM ranked
    UNION ALL
    SELECT p, step + 1, z + sqrt(2 * pi()) * exp(z * z / 2) * (p - 0.5) - list_sum(list_transform(
        range(100), lambda i: z * pow(2 * z * z, i) * exp(lgamma(i + 1) - lgamma(2 * i + 2))
    ))
    FROM newton WHERE step < 20
), scores AS (
    SELECT node, n, half, place, z, z - avg(z) OVER (PARTITION BY node, half) AS centred
    FROM ranked JOIN newton USING (p) WHERE step = 20
), variances AS (
    SELECT node, n, avg(variance) AS w, w * (n - 1) / n + var_samp(mean) AS v
    FROM (
        SELECT node, n, half, var_samp(z) AS variance, avg(z) AS mean, min(z) < max(z) AS varies
        FROM scores GROUP BY ALL
    )
    GROUP BY node, n HAVING bool_or(varies)
), correlations AS (
    SELECT node, b.place - a.place AS t, if(t = 0, 1, 1 - (w - sum(a.centred * b.centred) / (2 * a.n)) / v) AS rho
    FROM scores a JOIN scores b USING (node, half) JOIN variances USING (node)
    WHERE b.place >= a.place GROUP BY node, t, w, v, a.n
), pairs AS (
    SELECT node, min(sum(rho)) OVER (PARTITION BY node ORDER BY t // 2) AS lowered
    FROM correlations GROUP BY node, t // 2 HAVING count(*) = 2
), diagnosed AS (
    SELECT node, sqrt(v / w) AS rhat, 2 * n / greatest(2 * sum(greatest(lowered, 0)) - 1, 1 / log10(2 * n)) AS ess
    FROM variances JOIN pairs USING (node) GROUP BY node, n, v, w
)
SELECT unnest(node), n_draws, rhat, ess
FROM (SELECT node, count(x) AS n_draws FROM chains GROUP BY node) LEFT JOIN diagnosed USING (node)
