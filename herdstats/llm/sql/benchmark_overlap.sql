WITH texts AS (
    SELECT id, is_item,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), item_windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[first:first + size - 1], ' ') FOR first IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), doc_words AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), doc_windows AS (
    SELECT id, place, array_to_string(next_ten[:size], ' ') AS phrase
    FROM (
        SELECT id, place,
               list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
        FROM doc_words
    ) JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(next_ten)
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
