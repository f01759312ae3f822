-- Every window of every item against every place in every document, without fingerprints.
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS length, unnest(list_transform(
        range(1, greatest(len(words) - 11, 2)), lambda i: array_to_string(words[i:i + 12], ' '))) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), places AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - length + 2)) AS first_word, unnest(list_transform(
        range(1, len(words) - length + 2), lambda i: array_to_string(words[i:i + length - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT length FROM windows) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + length)) AS word
    FROM places JOIN windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
