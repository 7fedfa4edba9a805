-- uses: draw_nodes, expected_nodes
SELECT run_id, draw, coalesce(any_value(n_nodes), 0) AS n_expected, n_expected - count(role) AS n_absent,
    count(role) FILTER (val IS NULL) AS n_blank, count(*) - count(role) AS n_surplus,
    n_expected > 0 AND n_absent = 0 AND n_blank = 0 AS complete
FROM draw_nodes LEFT JOIN expected_nodes USING (run_id, node)
LEFT JOIN (SELECT run_id, count(*) AS n_nodes FROM expected_nodes GROUP BY run_id) USING (run_id)
GROUP BY run_id, draw
