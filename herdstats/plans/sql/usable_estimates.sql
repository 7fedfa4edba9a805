-- The field estimates that the population model can take as observations.
SELECT * FROM field_estimates
WHERE isfinite(mean) AND isfinite(tau) AND tau > 0 AND (
    kind = 'n' AND mean >= 0 OR kind = 'yf' AND mean BETWEEN 0 AND 2 OR kind = 'mf'
    OR kind IN ('s', 'h', 'o') AND mean BETWEEN 0 AND 1 AND age IN (2, 3) AND sex IN (1, 2)
)
