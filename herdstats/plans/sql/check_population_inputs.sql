-- uses: harvest_totals, initial_sizes, usable_estimates
WITH spans AS (
    SELECT dau_id, h.study_id, first_yr, greatest(first_yr, max(yr)) AS last_yr,
        4 * (last_yr - first_yr + 1) - count(*) FILTER (yr >= first_yr) AS missing_harvest
    FROM herds h LEFT JOIN harvest_totals USING (dau_id) GROUP BY dau_id, h.study_id, first_yr
), counted AS (
    SELECT *,
        (SELECT 6 - count(*) FROM initial_sizes i WHERE i.dau_id = s.dau_id AND isfinite(assumed) AND assumed > 0)::INT
            AS bad_sizes,
        (SELECT 13 - count(*) FROM rate_priors p
            WHERE p.study_id = s.study_id AND isfinite(mean) AND mean > 0 AND isfinite(tau) AND tau > 0
            AND (kind = 'r' AND age = 3 AND sex = 1 OR kind IN ('s', 'h', 'o') AND age IN (2, 3) AND sex IN (1, 2))
        )::INT AS missing_priors,
        (SELECT count(*) FROM usable_estimates e WHERE e.dau_id = s.dau_id AND yr BETWEEN first_yr AND last_yr)
            AS n_estimates
    FROM spans s
)
SELECT *, missing_harvest = 0 AND bad_sizes = 0 AND missing_priors = 0 AS ready FROM counted
