-- The log prior density of every draw of the four families. The error function is its power series.
-- uses: run_draws, draw_nodes, expected_nodes
WITH valued AS (
    SELECT d.run_id, d.draw, model_family, role, centre, low, high,
        if(role = 'effect', coalesce(own.val, 0), own.val) AS x,
        if(role = 'effect', pow(if(sd.val <= 0, 1, sd.val), -2), tau) AS weight
    FROM run_draws d JOIN expected_nodes USING (run_id) LEFT JOIN draw_nodes own USING (run_id, draw, node)
    LEFT JOIN draw_nodes sd ON sd.run_id = d.run_id AND sd.draw = d.draw AND sd.node = sd_node
    WHERE role <> 'size'
), scored AS (
    SELECT *, list_transform(
        if(low IS NULL, NULL, [(low - centre) * sqrt(weight / 2), (high - centre) * sqrt(weight / 2)]),
        lambda z: sign(z) * if(z = 0 OR abs(z) > 6, 1, list_sum(list_transform(
            range(150), lambda i: exp((2 * i + 1) * ln(abs(z)) - z * z - lgamma(i + 1.5))
        )))
    ) AS erf, CASE
        WHEN x IS NULL THEN NULL
        WHEN role = 'sd' THEN if(x > 0 AND x <= 100, -ln(100), '-inf'::DOUBLE)
        WHEN weight IS NULL THEN NULL
        WHEN x < low OR x > high THEN '-inf'::DOUBLE
        ELSE ln(weight / (2 * pi())) / 2 - weight * (x - centre) ** 2 / 2 - coalesce(ln((erf[2] - erf[1]) / 2), 0)
    END AS term
    FROM valued
)
SELECT run_id, draw, model_family, count(*) AS n_nodes, if(count(term) = count(*), sum(term), NULL) AS log_prior
FROM scored GROUP BY ALL
