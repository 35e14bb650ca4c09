"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# DuckDB has no CRC-32, so it is computed bit by bit, with the reflected polynomial 0xEDB88320.
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: [ord(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0])),
    lambda crc, fed: xor(xor(crc, fed) >> 1, (xor(crc, fed) & 1) * 3988292384), 4294967295))"""

TEXT_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, {_WORDS_SQL} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS content
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

REMOVED_REPEATS = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER thirteen AS content FROM tokens
    WINDOW thirteen AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER thirteen = 13),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS content
    FROM tokens ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 5 = 1 AS held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM lowered),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out
"""
