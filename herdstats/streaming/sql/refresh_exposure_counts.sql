-- Exposure is counted from scratch for every batch, and set against that of the batch before.
-- uses: unit_herds
WITH checks AS (
    SELECT * EXCLUDE (unit_code), year(make_timestamp(epoch_us(received_at)))::INT AS arrived,
        year(checked_on) * 12 + month(checked_on) - 1 AS occasion
    FROM collar_checks
), batches AS (
    SELECT arrived AS batch_yr, lead(arrived) OVER (ORDER BY arrived) AS next_yr FROM checks GROUP BY arrived
), spans AS (
    SELECT batch_yr, next_yr, animal_id, dau_id, sex, min(occasion) AS opening,
        coalesce(min(occasion) FILTER (status <> 1), max(occasion)) AS closing,
        first(status ORDER BY checked_on, check_id) FILTER (status <> 1) AS death
    FROM checks JOIN batches ON arrived <= batch_yr
    JOIN collar_animals USING (animal_id) JOIN unit_herds USING (unit_code)
    WHERE checked_on IS NOT NULL AND status BETWEEN 0 AND 3 AND sex IN (1, 2) GROUP BY ALL
), cells AS (
    SELECT batch_yr, next_yr, dau_id, sex, occasion, [
        count(*),
        count(*) FILTER (occasion = closing AND death = 2), count(*) FILTER (occasion = closing AND death <> 2)
    ] AS counts
    FROM (SELECT *, unnest(range(opening + 1, closing + 1)) AS occasion FROM spans) GROUP BY ALL
), earlier AS (
    SELECT next_yr AS batch_yr, dau_id, sex, occasion, counts AS old_counts FROM cells WHERE next_yr IS NOT NULL
)
SELECT batch_yr, dau_id, sex, (occasion // 12)::INT AS yr, (occasion % 12 + 1)::INT AS mon,
    CASE WHEN old_counts IS NULL THEN 'insert' WHEN counts IS NULL THEN 'delete' ELSE 'update' END AS action,
    coalesce(counts[1], 0) AS at_risk, coalesce(counts[1] - counts[2] - counts[3], 0) AS survived,
    coalesce(counts[2], 0) AS harvested, coalesce(counts[3], 0) AS other
FROM cells FULL JOIN earlier USING (batch_yr, dau_id, sex, occasion) WHERE counts IS DISTINCT FROM old_counts
