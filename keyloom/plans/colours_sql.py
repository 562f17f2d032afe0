"""Reference SQL (DuckDB) for the colour vote jobs.

The common steps: distinct records; a value holding a comma is split at every
comma with trailing empty fields dropped; fewer than two fields is an error;
the user is field 1 and the colour field 2, untrimmed; a vote is valid only
for exactly red, green or blue.
"""

VOTES = r"""
WITH recs AS (
    SELECT DISTINCT seq, key, value FROM colour_votes
), split AS (
    SELECT seq, key, value,
           string_split(regexp_replace(value, ',+$', ''), ',') AS fields
    FROM recs
), checked AS (
    SELECT seq, key, value, fields,
           CASE WHEN value IS NULL THEN 'null value'
                WHEN contains(value, ',') AND len(fields) < 2 THEN 'too few fields' END AS reason
    FROM split
), fields AS (
    SELECT seq, fields[1] AS "user", fields[2] AS colour
    FROM checked WHERE reason IS NULL AND contains(value, ',')
), valid AS (
    SELECT seq, "user", colour FROM fields WHERE colour IN ('red', 'green', 'blue')
), latest AS (
    SELECT "user", arg_max(colour, seq) AS colour, max(seq) AS seq FROM valid GROUP BY "user"
), counts AS (
    SELECT v.colour, CAST(count(l."user") AS BIGINT) AS count
    FROM (SELECT DISTINCT colour FROM valid) v LEFT JOIN latest l ON l.colour = v.colour
    GROUP BY v.colour
), prev AS (
    SELECT seq, "user", colour,
           lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS before
    FROM valid
), deltas AS (
    SELECT seq, "user", before AS colour, CAST(-1 AS INTEGER) AS delta, 0 AS step
    FROM prev WHERE before IS NOT NULL AND before <> colour
    UNION ALL
    SELECT seq, "user", colour, CAST(1 AS INTEGER) AS delta, 1 AS step
    FROM prev WHERE before IS NULL OR before <> colour
)
"""

VOTE_FIELDS = VOTES + 'SELECT seq, "user", colour FROM fields'

INVALID_VOTES = VOTES + "SELECT seq, key, value, reason FROM checked WHERE reason IS NOT NULL"

ALLOWED_VOTES = VOTES + 'SELECT seq, "user", colour FROM valid'

LATEST_VOTE_PER_USER = VOTES + 'SELECT "user", colour, seq FROM latest'

VOTE_DELTAS = VOTES + 'SELECT seq, "user", colour, delta FROM deltas'

COLOUR_COUNTS = VOTES + "SELECT colour, count FROM counts"

COLOUR_COUNTS_BINARY = VOTES + "SELECT colour AS key, unhex(lpad(hex(count), 16, '0')) AS value FROM counts"

COLOUR_COUNTS_CHANGELOG = VOTES + """
SELECT seq, CAST(step AS INTEGER) AS step, colour,
       CAST(sum(delta) OVER (PARTITION BY colour ORDER BY seq, step
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM deltas
"""

# The audit point used by the registered run: midway between the first and last seq.
MIDPOINT = "(SELECT (min(seq) + max(seq)) // 2 FROM colour_votes)"

COLOUR_COUNTS_AS_OF = COLOUR_COUNTS.replace(
    "SELECT DISTINCT seq, key, value FROM colour_votes",
    f"SELECT DISTINCT seq, key, value FROM colour_votes WHERE seq <= {MIDPOINT}",
)

BY_QUERY = {
    "vote_fields": VOTE_FIELDS,
    "invalid_votes": INVALID_VOTES,
    "allowed_votes": ALLOWED_VOTES,
    "latest_vote_per_user": LATEST_VOTE_PER_USER,
    "vote_deltas": VOTE_DELTAS,
    "colour_counts": COLOUR_COUNTS,
    "colour_counts_binary": COLOUR_COUNTS_BINARY,
    "colour_counts_changelog": COLOUR_COUNTS_CHANGELOG,
    "colour_counts_as_of": COLOUR_COUNTS_AS_OF,
    "colour_counts_stream": COLOUR_COUNTS,
    "colour_counts_changelog_stream": COLOUR_COUNTS_CHANGELOG,
}
