WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
stop_words AS (
    SELECT unnest(regexp_extract_all('
        a an and are as at be but by for from have in is it not of on or that the this to was with
        au avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui sur un une
        auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu
        al como con del el es las lo los no para por se su una y', '\S+'))
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
covered AS (
    SELECT doc_id, word, bool_or(occurrences > 1) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS repeats
    FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS occurrences FROM windows)
),
totals AS (
    SELECT doc_id, sum(length(word))::BIGINT AS chars, count(*) FILTER (repeats) AS repeated,
           count(*) FILTER (lower(word) IN (FROM stop_words)) AS stops
    FROM covered
    GROUP BY doc_id
),
judged AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')]) AS bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS cut_off,
           concat_ws(',',
               CASE WHEN n_words < 50 THEN 'too_short' END,
               CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
               CASE WHEN word_chars NOT BETWEEN 3 * greatest(n_words, 1) AND 12 * n_words THEN 'odd_word_length' END,
               CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
               CASE WHEN 50 * coalesce(stops, 0) < greatest(n_words, 1) THEN 'few_stop_words' END,
               CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
               CASE WHEN 10 * bullets > 9 * len(lines) THEN 'mostly_bullets' END,
               CASE WHEN 10 * cut_off > 3 * len(lines) THEN 'cut_off_lines' END) AS failed_rules
    FROM split LEFT JOIN totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
