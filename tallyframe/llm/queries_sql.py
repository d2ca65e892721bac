"""DuckDB statements for the text queries that SQL can express. The tests compare the queries with them."""

_WORDS_CTE = r"""
    worded AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    word_rows AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
"""


def _ngram_windows_cte(size: int) -> str:
    return f"""
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
        FROM word_rows
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING)
        QUALIFY count(*) OVER ahead = {size}
    )"""


QUALITY_VERDICTS_SQL = rf"""
    WITH {_WORDS_CTE}, {_ngram_windows_cte(3)},
    repeats AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeats, range(3) steps(step) GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM worded
    ),
    measured AS (
        SELECT doc_id, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(covered.n, 0) AS n_repeat_words,
               len(lines) AS n_lines,
               coalesce(list_sum([length(line) FOR line IN lines])
                        - list_sum([length(line) FOR line IN list_distinct(lines)]), 0)::BIGINT AS dup_line_chars,
               len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
               len(regexp_extract_all(text, '[0-9]')) AS n_digits
        FROM lined LEFT JOIN covered USING (doc_id)
    ),
    judged AS (
        SELECT *, (n_words < 50)::BIGINT
                  + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
                  + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
                  + 8 * (word_chars NOT BETWEEN 3 * n_words AND 10 * n_words)::BIGINT
                  + 16 * (100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 20 * word_chars)::BIGINT
                  + 32 * (100 * n_capitals > 30 * word_chars)::BIGINT
                  + 64 * (100 * n_digits > 40 * word_chars)::BIGINT AS failures
        FROM measured
    )
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failures % 4 > 0 AS base_failed,
           failures = 0 AS kept, n_lines, dup_line_chars, n_capitals, n_digits, failures, 'v2' AS policy
    FROM judged
"""

REPEATED_PASSAGES_SQL = f"""
    WITH {_WORDS_CTE}, {_ngram_windows_cte(50)},
    repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
    removed AS (SELECT DISTINCT doc_id, place + step AS place FROM repeats, range(50) steps(step)),
    rest AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
        FROM word_rows ANTI JOIN removed USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept, '')) AS kept_sha256
    FROM worded LEFT JOIN rest USING (doc_id)
"""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SOURCE_DIVERGENCES_SQL = rf"""
    WITH docs AS (
        SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents
    ),
    used AS (SELECT row_id, lang, source, unnest(terms) AS term FROM docs),
    vocabulary AS (SELECT lang, term, count(*) AS n FROM used GROUP BY ALL HAVING count(DISTINCT row_id) >= 3),
    usual AS (
        SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q FROM vocabulary
    ),
    counted AS (
        SELECT lang, source, term, q, coalesce(n, 0) AS n
        FROM (SELECT DISTINCT lang, source FROM docs) JOIN usual USING (lang)
        LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM used GROUP BY ALL) USING (lang, source, term)
    ),
    shares AS (
        SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counted
    ),
    padded AS (SELECT lang, source, term, p FROM shares UNION ALL SELECT DISTINCT lang, source, '', 1 FROM docs),
    findings AS (
        SELECT lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
        FROM padded a JOIN padded b USING (lang, term) WHERE a.source <> b.source GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
    )
    SELECT lang, source, part, item, value::BIGINT AS value,
           (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
    FROM findings QUALIFY part = 'pair' OR rank <= 200
"""

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
    FROM (SELECT doc_id, {_ASCII_LOWER} AS folded FROM documents)
    WINDOW copies AS (PARTITION BY folded)
"""
