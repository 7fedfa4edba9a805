-- The error function is its power series.
-- uses: draw_classes, initial_sizes
WITH truncated AS (
    SELECT *, sqrt(assumed / 40) AS z, if(z > 6, 1, list_sum(list_transform(
        range(150), lambda i: exp((2 * i + 1) * ln(z) - z * z - lgamma(i + 1.5))
    ))) AS erf
    FROM initial_sizes WHERE isfinite(assumed) AND assumed > 0
), scored AS (
    SELECT *, -ln(40 * pi() * assumed) / 2 - (n - assumed) ** 2 / (40 * assumed) - ln((1 + erf) / 2) AS term
    FROM draw_classes LEFT JOIN truncated USING (dau_id, age, sex) WHERE yr = first_yr
)
SELECT run_id, draw, dau_id, if(count(term) = 6, sum(if(n < 0, '-inf'::DOUBLE, term)), NULL) AS loglik
FROM scored GROUP BY ALL
