-- Every class of the population draws' herd-years, with the log probability of its harvest if that is reported.
-- uses: draw_classes
SELECT *, round(n) - harvested AS spared, CASE
    WHEN spared + h IS NULL THEN NULL
    WHEN spared < 0 THEN '-inf'::DOUBLE
    ELSE lgamma(round(n) + 1) - lgamma(harvested + 1) - lgamma(spared + 1)
        + if(harvested = 0, 0, harvested * ln(h)) + if(spared = 0, 0, spared * ln(1 - h))
END AS term
FROM draw_classes
