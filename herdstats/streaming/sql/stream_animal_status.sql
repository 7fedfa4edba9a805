SELECT animal_id, min(checked_on) AS first_seen, max(checked_on) FILTER (status = 1) AS last_alive,
    min(checked_on) FILTER (status <> 1) AS died_on,
    first(status ORDER BY checked_on, check_id) FILTER (status <> 1) AS death_status,
    coalesce(last_alive > died_on, false) AS heard_after_death
FROM collar_checks WHERE animal_id IS NOT NULL AND checked_on IS NOT NULL AND status BETWEEN 0 AND 3
GROUP BY animal_id
