-- The log probability of every valid survey under every composition draw.
-- uses: current_surveys, composition_shares
SELECT run_id, draw, survey_id, classified, lgamma(classified + 1) + 0 * py + list_sum(list_transform(
    [{n: young, p: py}, {n: female, p: paf}, {n: male, p: pam}],
    lambda c: CASE WHEN c.n = 0 THEN 0 WHEN c.p = 0 THEN '-inf'::DOUBLE ELSE c.n * ln(c.p) - lgamma(c.n + 1) END
)) AS term
FROM current_surveys JOIN composition_shares USING (dau_id, yr) WHERE verdict = 'valid'
