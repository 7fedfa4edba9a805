-- The log density of every matched estimate. The error function is its power series.
-- uses: match_estimates
SELECT run_id, draw, estimate_id, m.kind, list_transform(
    [-predicted * sqrt(tau / 2), if(m.kind = 'n', 99, (if(m.kind = 'yf', 2, 1) - predicted) * sqrt(tau / 2))],
    lambda x: sign(x) * if(x = 0 OR abs(x) > 6, 1, list_sum(list_transform(
        range(150), lambda i: exp((2 * i + 1) * ln(abs(x)) - x * x - lgamma(i + 1.5))
    )))
) AS erf, ln(tau / (2 * pi())) / 2 - z * z / 2 - if(m.kind = 'mf', 0, ln((erf[2] - erf[1]) / 2)) AS term
FROM match_estimates m JOIN field_estimates USING (estimate_id)
