-- uses: counted_draws, exposure_counts, kf_monthly_survival, ms_monthly_rates, current_surveys, composition_shares
-- uses: draw_classes, match_estimates
WITH counted AS (
    SELECT run_id, draw, dau_id, 'collars' AS source, [survived, harvested + other] AS counts, [k.s, 1 - k.s] AS p
    FROM exposure_counts JOIN kf_monthly_survival k USING (dau_id, sex, yr, mon)
    UNION ALL
    SELECT run_id, draw, dau_id, 'collars', [survived, harvested, other], [m.s, m.h, m.o]
    FROM exposure_counts JOIN ms_monthly_rates m USING (dau_id, sex, yr, mon)
    UNION ALL
    SELECT run_id, draw, dau_id, 'surveys', [young, female, male], [py, paf, pam]
    FROM current_surveys JOIN composition_shares USING (dau_id, yr) WHERE verdict = 'valid'
    UNION ALL
    SELECT run_id, draw, dau_id, 'harvest', [harvested, round(n) - harvested], [h, 1 - h]
    FROM draw_classes WHERE harvested IS NOT NULL
), terms AS (
    SELECT run_id, draw, dau_id, source, len(p) - 1 AS freedom, list_sum(list_transform(
        p, lambda share, i: if(share * list_sum(counts) = 0, 0, (counts[i] - share * list_sum(counts)) ** 2
            / (share * list_sum(counts)))
    )) AS term
    FROM counted
    UNION ALL
    SELECT run_id, draw, dau_id, kind, 1, z * z FROM match_estimates
)
SELECT run_id, dau_id, source, n_draws, count(*) // n_draws AS n_obs,
    if(count(term) = count(*), sum(term) / n_draws, NULL) AS chi2, chi2 / n_obs / freedom AS dispersion
FROM terms JOIN counted_draws USING (run_id, draw) GROUP BY run_id, dau_id, source, n_draws, freedom
