"""Equivalent DuckDB queries for the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS address
    FROM pages
), parsed AS (
    SELECT page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM worded GROUP BY lang
), occurrences AS (
    SELECT lang, size,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, range(1, 6) sizes(size)
), frequent AS (
    SELECT lang, phrase, size, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences GROUP BY lang, phrase, size HAVING a >= 100
), inside AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM frequent, range(1, 6) firsts(i), range(1, 6) lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
), scored AS (
    SELECT c.lang, c.phrase, c.a, l.a AS l, r.a AS r, n::BIGINT AS n,
           (1000::HUGEINT * c.a * n // (l.a::HUGEINT * r.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM frequent) c
    JOIN frequent l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[:cut], ' ')
    JOIN frequent r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[cut + 1:], ' ')
    JOIN totals t ON t.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored LEFT JOIN inside USING (lang, phrase)
WHERE longer IS NULL OR longer < a
QUALIFY rank <= 2000
"""

LINE_RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text, count(*) OVER (PARTITION BY source) AS host_size,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second, unnest(words[3:]) AS third
    FROM texts WHERE len(words) >= 3
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1), range(3) shifts(shift)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, host_size, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS own,
           regexp_replace(lower(array_to_string(own, ' ')), '[0-9]+', '0', 'g') AS normal_form
    FROM (SELECT doc_id, source, host_size, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE len(own) > 0
), losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           sum(len(own)) FILTER (holders > 3 AND 100 * holders > host_size) AS n_removed_words,
           count(*) FILTER (holders > 3 AND 100 * holders > host_size) AS n_removed_lines
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal_form) AS holders FROM lines)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS repeated, coalesce(n_removed_words, 0)::BIGINT AS lost,
           coalesce(n_removed_lines, 0) AS n_removed_lines,
           n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
           lost > 0 AND (n_words - lost < 50 OR 100 * lost > 50 * n_words) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, depleted, lost AS n_removed_words, n_removed_lines
FROM measured
"""
