-- Every node that a run calls for, with its prior: a normal, an effect under an sd node, or an sd.
WITH run_years AS (
    SELECT run_id, unnest(range(first_yr, last_yr + 1)) AS yr FROM model_runs
), run_herds AS (
    SELECT run_id, dau_id FROM model_runs JOIN herds USING (study_id)
), rate_runs AS (
    SELECT run_id, model_family, k, model_family <> 'comp' AS monthly,
        monthly AND model_variant LIKE '%feSex%' AS by_sex, monthly AND model_variant LIKE '%wsi%' AS by_winter,
        contains(model_variant, if(monthly, 'dreSpace', 'dD')) AS by_herd,
        contains(model_variant, if(monthly, 'mreTime', 'tT')) AS by_period
    FROM model_runs, range(1, 3) outcomes(k) WHERE model_family IN ('ms', 'comp') OR model_family = 'kf' AND k = 1
), population_runs AS (
    FROM model_runs WHERE model_family = 'ipm'
), informative AS (
    SELECT run_id, study_id, 'r' AS kind, 3 AS age, 1 AS sex, 'r_mu//////' AS node FROM population_runs
    UNION ALL
    SELECT run_id, study_id, ['s', 'h', 'o'][k], age, sex, concat('base/', k, '////', age, '/', sex)
    FROM population_runs, range(1, 4) outcomes(k), range(2, 4) ages(age), range(1, 3) sexes(sex)
), vital AS (
    SELECT run_id, term, sex, sd || '//////' AS sd_node, bound, contains(model_variant, 's' || rate) AS by_herd
    FROM population_runs, (VALUES
        ('R', 'r_eff', NULL, 'sd_r', 5), ('jS', 'js_eff', NULL, 'sd_js', NULL),
        ('aS', 'as_eff', 1, 'sd_as', NULL), ('aS', 'as_eff', 2, 'sd_as', NULL)
    ) effects(rate, term, sex, sd, bound)
    WHERE by_herd OR contains(model_variant, 't' || rate)
), effects AS (
    SELECT run_id, concat('dau_eff/', k, '/', dau_id, '////') AS node, concat('sd_dau/', k, '/////') AS sd_node,
        NULL::INT AS bound
    FROM rate_runs JOIN run_herds USING (run_id) WHERE by_herd
    UNION ALL
    SELECT run_id, concat('yr_eff/', k, '//', yr, '///'), concat('sd_yr/', k, '/////'), NULL
    FROM rate_runs JOIN run_years USING (run_id) WHERE by_period AND NOT monthly
    UNION ALL
    SELECT run_id, concat('month_eff/', k, '//', yr, '/', mon, '//'), concat('sd_month/', k, '///', mon, '//'), NULL
    FROM rate_runs JOIN run_years USING (run_id), range(1, 13) months(mon) WHERE by_period AND monthly
    UNION ALL
    SELECT run_id, concat(term, '//', dau_id, '////', sex), sd_node, bound
    FROM vital JOIN run_herds USING (run_id) WHERE by_herd
    UNION ALL
    SELECT run_id, concat(term, '///', yr, '///', sex), sd_node, bound
    FROM vital JOIN run_years USING (run_id) WHERE NOT by_herd
), sds AS (
    SELECT run_id, concat('sd_dau/', k, '/////') AS node FROM rate_runs WHERE by_herd
    UNION SELECT run_id, if(monthly, concat('sd_month/', k, '///', mon, '//'), concat('sd_yr/', k, '/////'))
    FROM rate_runs, range(1, 13) months(mon) WHERE by_period
    UNION SELECT run_id, sd_node FROM vital
)
SELECT DISTINCT run_id, concat('mu/', k, '/////', if(by_sex, sex, NULL)) AS node, 'normal' AS role,
    CASE model_family WHEN 'kf' THEN 1.5 WHEN 'ms' THEN [3, 1][k] ELSE 0 END::DOUBLE AS centre,
    if(monthly, 1, 0.0001)::DOUBLE AS tau
FROM rate_runs, range(1, 3) sexes(sex)
UNION ALL BY NAME
SELECT run_id, 'wsi_eff/1/////' AS node, 'normal' AS role, 0 AS centre, 0.001 AS tau
FROM rate_runs WHERE by_winter AND k = 1
UNION ALL BY NAME
SELECT run_id, node, 'normal' AS role, if(kind = 'r', ln(mean), mean) AS centre, tau,
    if(kind = 'r', -1, 0) AS low, if(kind = 'r', 2, 1) AS high
FROM informative LEFT JOIN (FROM rate_priors WHERE isfinite(mean) AND mean > 0 AND isfinite(tau) AND tau > 0)
USING (study_id, kind, age, sex)
UNION ALL BY NAME
SELECT run_id, node, 'effect' AS role, 0 AS centre, sd_node, -bound AS low, bound AS high FROM effects
UNION ALL BY NAME
SELECT run_id, node, 'sd' AS role FROM sds
UNION ALL BY NAME
SELECT run_id, concat('n//', dau_id, '/', yr, '//', age, '/', sex) AS node, 'size' AS role
FROM population_runs JOIN run_herds USING (run_id) JOIN run_years USING (run_id),
    range(1, 4) ages(age), range(1, 3) sexes(sex)
