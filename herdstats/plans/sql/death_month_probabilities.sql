-- uses: scored_spells
WITH chances AS (
    SELECT *, 1 - product(s) OVER whole AS divisor, (1 - s) * coalesce(
        product(s) OVER (whole ORDER BY yr, mon ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1
    ) AS dies_now
    FROM scored_spells WHERE died AND n_intervals > 1 WINDOW whole AS (PARTITION BY run_id, draw, animal_id)
    QUALIFY count(s) OVER whole = n_intervals AND divisor > 0
)
SELECT run_id, animal_id, yr, mon, count(*)::INT AS n_draws, avg(dies_now / divisor) AS probability
FROM chances GROUP BY ALL
