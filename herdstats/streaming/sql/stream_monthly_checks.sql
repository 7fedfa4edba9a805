SELECT unit_code, year(checked_on)::INT AS yr, month(checked_on)::INT AS mon, count(*) AS n_checks,
    count(*) FILTER (status = 1) AS n_alive, count(*) FILTER (status IN (0, 2, 3)) AS n_dead,
    count(*) FILTER (status IS NULL) AS n_unheard, count(*) FILTER (status NOT BETWEEN 0 AND 3) AS n_invalid
FROM (SELECT DISTINCT * FROM collar_checks) WHERE checked_on IS NOT NULL GROUP BY ALL
