-- uses: encounter_histories
WITH counted AS (
    SELECT study_id, yr * 12 + mon - 1 AS occasion, count(*) AS n_followed, count(state) AS n_seen
    FROM encounter_histories GROUP BY ALL
), months AS (
    SELECT study_id, min(occasion) AS opening, unnest(range(min(occasion), max(occasion) + 1)) AS occasion
    FROM counted GROUP BY study_id
)
SELECT study_id, (occasion - opening + 1)::INT AS occ, (occasion // 12)::INT AS yr, (occasion % 12 + 1)::INT AS mon,
    (yr - opening // 12 + 1)::INT AS yr_index, coalesce(n_followed, 0) AS n_followed, coalesce(n_seen, 0) AS n_seen
FROM months LEFT JOIN counted USING (study_id, occasion)
