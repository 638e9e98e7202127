WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
placed AS (
    SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT is_item, id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS phrase
    FROM placed, widths
    QUALIFY place + width - 1 <= n AND (NOT is_item OR width = least(n, 13))
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS hit
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
