-- uses: run_draws, mean_growth_rate
WITH latest AS (
    SELECT study_id, first(run_id ORDER BY submitted_at DESC, run_id DESC) AS run_id
    FROM run_draws WHERE model_family = 'ipm' GROUP BY study_id
), risks AS (
    SELECT dau_id, study_id, run_id, count(*)::INT AS n_draws, count(*) FILTER (mean_growth < 1)::INT AS n_declining,
        n_declining / n_draws AS p_decline, median(mean_growth) AS median_growth
    FROM mean_growth_rate JOIN latest USING (run_id) WHERE mean_growth IS NOT NULL GROUP BY dau_id, study_id, run_id
)
SELECT *, row_number() OVER (ORDER BY p_decline DESC, n_draws DESC, dau_id) AS place FROM risks
