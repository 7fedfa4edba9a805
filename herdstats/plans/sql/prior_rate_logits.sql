WITH usable AS (
    FROM rate_priors WHERE isfinite(mean) AND mean > 0 AND age IN (2, 3) AND sex IN (1, 2)
)
SELECT study_id, age, sex, ps.mean + ph.mean + po.mean AS total,
    ln(ps.mean / po.mean) AS s_logit, ln(ph.mean / po.mean) AS h_logit,
    ps.mean / total AS s, ph.mean / total AS h, po.mean / total AS o
FROM usable ps JOIN usable ph USING (study_id, age, sex) JOIN usable po USING (study_id, age, sex)
WHERE ps.kind = 's' AND ph.kind = 'h' AND po.kind = 'o'
