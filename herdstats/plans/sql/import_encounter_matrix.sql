WITH occasions AS (
    SELECT row_id, unnest(range(first_occ, last_occ + 1))::INT AS occ, matrix_id, dau_index, dau_id, sex, starts_on,
        first_occ, eh
    FROM (SELECT DISTINCT * FROM matrix_rows) JOIN analyst_matrices USING (matrix_id)
    JOIN matrix_daus USING (matrix_id, dau_index)
    WHERE sex IN (1, 2) AND 1 <= first_occ AND first_occ <= last_occ AND last_occ <= len(eh)
), states AS (
    SELECT *, starts_on + to_months(occ - 1) AS day, coalesce(eh[occ], CASE WHEN occ = first_occ THEN 1 END) AS state
    FROM occasions
), moves AS (
    SELECT *, max(occ) FILTER (state BETWEEN 1 AND 4) OVER earlier AS from_occ,
        arg_max(state, occ) FILTER (state BETWEEN 1 AND 4) OVER earlier AS from_state
    FROM states
    WINDOW earlier AS (PARTITION BY row_id ORDER BY occ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT row_id, occ, matrix_id, dau_index, dau_id, sex, year(day)::INT AS yr, month(day)::INT AS mon, state,
        CASE
            WHEN state NOT BETWEEN 1 AND 4 THEN 'code'
            WHEN occ = first_occ AND state != 1 THEN 'start'
            WHEN from_state = 1 AND state = 4 AND occ = from_occ + 1 OR from_state > 1 AND state != 4 THEN 'move'
        END AS issue
    FROM moves
)
SELECT *, count(issue) OVER (PARTITION BY row_id) = 0 AS accepted FROM judged
