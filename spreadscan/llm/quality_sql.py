"""DuckDB SQL reference implementation of the ``quality_ledger`` query over a ``documents`` table."""

QUALITY_METRICS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT row_no, place, word = lag(word) OVER in_order AS doubled,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place)
), covered AS (
    SELECT row_no, doubled, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS repeated
    FROM (SELECT *, len(five) = 5 AND count(*) OVER (PARTITION BY row_no, five) > 1 AS repeats FROM placed)
), repetition AS (
    SELECT row_no, count(*) FILTER (repeated) AS repeated, count(*) FILTER (doubled) AS doubled FROM covered GROUP BY 1
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           len(lines) AS n_lines, coalesce(doubled, 0) AS n_doubled,
           length(regexp_replace(body, '[^\pL\pM]+', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM split LEFT JOIN repetition USING (row_no)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT + 2 * (5 * n_repeat_words > n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
              + 8 * (10 * n_doubled > 3 * n_words)::INT + 16 * (10 * n_capitals > 7 * n_letters)::INT
              + 32 * (5 * n_letters < 2 * word_chars)::INT
              + 64 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INT
              + 128 * (2 * n_dup_lines > n_lines)::INT + 256 * (10 * n_dup_lines > 3 * n_lines)::INT
              + 512 * (5 * n_letters < 4 * word_chars)::INT + 1024 * (n_words > 100000)::INT AS failure_bits,
           CASE failure_bits & 255
               WHEN 1 THEN 'too_few_words' WHEN 2 THEN 'repeated_passages' WHEN 4 THEN 'many_symbols'
               WHEN 8 THEN 'stuttering' WHEN 16 THEN 'shouting' WHEN 32 THEN 'few_letters'
               WHEN 64 THEN 'odd_word_length' WHEN 128 THEN 'mostly_repeated_lines'
           END AS sole_rule
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, (failure_bits & 3) > 0 AS base_failed,
       (failure_bits & 255) = 0 AS kept, failure_bits, 2 AS policy_version, sole_rule,
       nullif(count(sole_rule) OVER (PARTITION BY sole_rule), 0) AS sole_rule_rejects
FROM ledger
"""
