WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
ngrams AS (
    SELECT doc_id, n, place, array_to_string(words[place : place + n - 1], ' ') AS ngram
    FROM (
        SELECT doc_id, words, n, unnest(range(1, len(words) - n + 2)) AS place
        FROM (SELECT doc_id, words, unnest([3, 5, 7, 10]) AS n FROM texts)
    )
),
covered_words AS (
    SELECT DISTINCT doc_id, n, unnest(range(place, place + n)) AS covered,
        unnest(string_split(ngram, ' ')) AS word
    FROM (FROM ngrams QUALIFY count(*) OVER (PARTITION BY doc_id, n, ngram) > 1)
),
by_ngram AS (
    SELECT doc_id, count(*) FILTER (n = 3) AS n_repeat_words,
        sum(length(word)) FILTER (n = 3) AS chars3, sum(length(word)) FILTER (n = 5) AS chars5,
        sum(length(word)) FILTER (n = 7) AS chars7, sum(length(word)) FILTER (n = 10) AS chars10
    FROM covered_words GROUP BY doc_id
),
lines AS (
    SELECT doc_id, count(*) - 1 AS repeats,
        length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    GROUP BY doc_id, line
),
by_line AS (
    SELECT doc_id, sum(repeats) AS n_dup_lines, sum(repeats * chars) AS line_chars
    FROM lines WHERE chars > 0 GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(n_dup_lines, 0)::BIGINT AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(line_chars, 0) / greatest(word_chars, 1) AS line_coverage,
        coalesce(chars3, 0) / greatest(word_chars, 1) AS ngram3_coverage,
        coalesce(chars5, 0) / greatest(word_chars, 1) AS ngram5_coverage,
        coalesce(chars7, 0) / greatest(word_chars, 1) AS ngram7_coverage,
        coalesce(chars10, 0) / greatest(word_chars, 1) AS ngram10_coverage
    FROM texts LEFT JOIN by_ngram USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND line_coverage <= 0.2 AND ngram3_coverage <= 0.5 AND ngram5_coverage <= 0.4
        AND ngram7_coverage <= 0.35 AND ngram10_coverage <= 0.3 AS kept,
    line_coverage, ngram3_coverage, ngram5_coverage, ngram7_coverage, ngram10_coverage
FROM measured
