"""Reference SQL (DuckDB) for the word count jobs.

The common steps: distinct non-null lines, lower-cased, split at runs of
space/tab/LF/VT/FF/CR keeping a leading empty token and dropping trailing
ones, each token stripped of U+0000..U+0020 at both ends.
"""

TOKENS = r"""
WITH lines AS (
    SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL
), low AS (
    SELECT seq, lower(value) AS v FROM lines
), cut AS (
    SELECT seq, v, regexp_replace(v, '[ \t\n\x0B\f\r]+$', '') AS s FROM low
), parts AS (
    SELECT seq,
           CASE WHEN s = '' AND v <> '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END AS toks
    FROM cut
), tokens AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS pos,
           regexp_replace(toks[i], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
    FROM parts, range(1, len(toks) + 1) AS r(i)
), counts AS (
    SELECT token AS word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY token
)
"""

LINE_TOKENS = TOKENS + "SELECT seq, pos, token FROM tokens"

WORD_COUNT = TOKENS + "SELECT word, count FROM counts"

LOWERCASE_LINES = "SELECT DISTINCT seq, key, lower(value) AS value FROM text_lines"

WORD_COUNT_CHANGELOG = TOKENS + """
SELECT seq, pos, token AS word,
       CAST(count(*) OVER (PARTITION BY token ORDER BY seq, pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM tokens
"""

TOP_WORDS = TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 100
"""

WORD_COUNTS_BINARY = TOKENS + """
SELECT word AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM counts
"""

WEEKLY_WORD_TRENDS = TOKENS + """
, dated AS (
    SELECT DISTINCT seq, CAST(date_trunc('week', CAST(ts AS DATE)) AS DATE) AS week FROM text_lines
), weekly AS (
    SELECT week, token AS word, count(*) AS n FROM tokens JOIN dated USING (seq) GROUP BY ALL
)
SELECT now.week, now.word, now.n AS count, now.n - coalesce(before.n, 0) AS change
FROM weekly AS now LEFT JOIN weekly AS before ON before.word = now.word AND before.week = now.week - 7
"""

BY_QUERY = {
    "weekly_word_trends": WEEKLY_WORD_TRENDS,
    "line_tokens": LINE_TOKENS,
    "word_count": WORD_COUNT,
    "lowercase_lines": LOWERCASE_LINES,
    "word_count_changelog": WORD_COUNT_CHANGELOG,
    "top_words": TOP_WORDS,
    "word_counts_binary": WORD_COUNTS_BINARY,
    "word_count_stream": WORD_COUNT,
    "word_count_incremental": WORD_COUNT,
    "word_count_changelog_stream": WORD_COUNT_CHANGELOG,
}
