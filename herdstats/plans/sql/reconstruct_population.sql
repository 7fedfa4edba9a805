-- uses: prior_paths
SELECT dau_id, yr, (i // 2 + 1)::INT AS age, (i % 2 + 1)::INT AS sex, p.n[i + 1] AS n, p.n[i + 1] < 0 AS negative
FROM prior_paths p, range(6) classes(i)
