-- The herds' assumed first-year sizes with one row per class.
SELECT dau_id, unnest([1, 1, 2, 2, 3, 3]) AS age, unnest([1, 2, 1, 2, 1, 2]) AS sex,
    unnest([fawn_f, fawn_m, juv_f, juv_m, adult_f, adult_m]) AS assumed
FROM herds
