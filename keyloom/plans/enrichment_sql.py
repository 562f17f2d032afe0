"""Reference SQL (DuckDB) for the profile and enrichment jobs.

Profile records with a null key are skipped and a null value is a delete.
A purchase (non-null key and value) sees its buyer's profile record with the
greatest smaller seq; a delete or no record means no profile.
"""

CHANGES = r"""
WITH changes AS (
    SELECT DISTINCT seq, key, value, ts FROM user_profiles WHERE key IS NOT NULL
), facts AS (
    SELECT DISTINCT seq, key, value FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL
), last_change AS (
    SELECT key, arg_max_null(value, seq) AS value, max(seq) AS seq FROM changes GROUP BY key
), current AS (
    SELECT key, value AS profile, seq FROM last_change WHERE value IS NOT NULL
), at_purchase AS (
    SELECT f.seq, f.key, f.value, c.seq AS change_seq, c.value AS profile
    FROM facts f ASOF LEFT JOIN changes c ON f.key = c.key AND f.seq > c.seq
)
"""

CURRENT_PROFILES = CHANGES + 'SELECT key AS "user", profile, seq FROM current'

COMPACTED_PROFILE_LOG = CHANGES + """
SELECT c.seq, c.key, c.value, c.ts FROM changes c JOIN last_change l ON c.key = l.key AND c.seq = l.seq
"""

ENRICH_PURCHASES_INNER = CHANGES + """
SELECT seq, key, 'Purchase=' || value || ', UserInfo = [' || profile || ']' AS value
FROM at_purchase WHERE profile IS NOT NULL
"""

ENRICH_PURCHASES_LEFT = CHANGES + """
SELECT seq, key,
       CASE WHEN profile IS NOT NULL THEN 'Purchase= ' || value || ', UserInfo = [' || profile || ']'
            ELSE 'Purchase=' || value || ',UserInfo=null' END AS value
FROM at_purchase
"""

ENRICH_PURCHASES_SNAPSHOT_INNER = CHANGES + """
SELECT f.seq, f.key, 'Purchase=' || f.value || ', UserInfo = [' || c.profile || ']' AS value
FROM facts f JOIN current c ON f.key = c.key
"""

ENRICH_PURCHASES_SNAPSHOT_LEFT = CHANGES + """
SELECT f.seq, f.key,
       CASE WHEN c.profile IS NOT NULL THEN 'Purchase= ' || f.value || ', UserInfo = [' || c.profile || ']'
            ELSE 'Purchase=' || f.value || ',UserInfo=null' END AS value
FROM facts f LEFT JOIN current c ON f.key = c.key
"""

UNMATCHED_PURCHASES = CHANGES + """
SELECT seq, key AS "user", value AS purchase,
       CASE WHEN change_seq IS NULL THEN 'no profile' ELSE 'deleted' END AS reason
FROM at_purchase WHERE profile IS NULL
"""

BACKFILL_PURCHASES = CHANGES + """
SELECT a.seq, a.key, min(c.seq) AS profile_seq, 'Purchase= ' || a.value || ', UserInfo = [' || arg_min(c.value, c.seq) || ']' AS value
FROM at_purchase a JOIN changes c ON a.key = c.key AND c.seq > a.seq
WHERE a.profile IS NULL AND c.value IS NOT NULL
GROUP BY a.seq, a.key, a.value
"""

ERASE_DELETED_PROFILES = CHANGES + """
SELECT a.seq, a.key,
       CASE WHEN a.profile IS NOT NULL AND coalesce(d.seq < a.seq, true) THEN 'Purchase= ' || a.value || ', UserInfo = [' || a.profile || ']'
            ELSE 'Purchase=' || a.value || ',UserInfo=null' END AS value
FROM at_purchase a LEFT JOIN (SELECT key, max(seq) AS seq FROM changes WHERE value IS NULL GROUP BY key) d ON a.key = d.key
"""

ENRICHMENT_DRIFT = CHANGES + """
SELECT a.seq, a.key AS "user", a.profile AS profile_then, c.profile AS profile_now
FROM at_purchase a LEFT JOIN current c ON a.key = c.key
WHERE a.profile IS DISTINCT FROM c.profile
"""

PROFILE_HISTORY = CHANGES + """
SELECT "user", profile, valid_from, valid_to FROM (
    SELECT key AS "user", value AS profile, seq AS valid_from,
           lead(seq) OVER (PARTITION BY key ORDER BY seq) AS valid_to
    FROM changes
) WHERE profile IS NOT NULL
"""

ORPHAN_PROFILE_DELETES = CHANGES + """
SELECT seq, "user" FROM (
    SELECT seq, key AS "user", value,
           lag(seq) OVER (PARTITION BY key ORDER BY seq) AS prev_seq,
           lag(value) OVER (PARTITION BY key ORDER BY seq) AS prev_value
    FROM changes
) WHERE value IS NULL AND (prev_seq IS NULL OR prev_value IS NULL)
"""

LIVE_PROFILES_CHANGELOG = CHANGES + """
SELECT seq, CAST(sum(delta) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS live_profiles
FROM (
    SELECT seq,
           CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END
           - CASE WHEN lag(seq) OVER w IS NOT NULL AND lag(value) OVER w IS NOT NULL THEN 1 ELSE 0 END AS delta
    FROM changes
    WINDOW w AS (PARTITION BY key ORDER BY seq)
)
"""

PURCHASES_PER_USER = CHANGES + """
SELECT key AS "user", CAST(count(*) AS BIGINT) AS purchases FROM facts GROUP BY key
"""

PROFILE_PURCHASE_LOG_EXPORT = """
SELECT DISTINCT seq, 'profile' AS source, key, value FROM user_profiles WHERE key IS NOT NULL
UNION ALL
SELECT DISTINCT seq, 'purchase' AS source, key, value FROM user_purchases WHERE key IS NOT NULL
"""

RECORDS_FROM_POSITION = "SELECT DISTINCT seq, key, value, ts FROM bank_transactions"

READ_RECORD_LOG = """
SELECT DISTINCT 'text_lines' AS log, seq, key, value, ts FROM text_lines
UNION ALL SELECT DISTINCT 'colour_votes', seq, key, value, ts FROM colour_votes
UNION ALL SELECT DISTINCT 'bank_transactions', seq, key, value, ts FROM bank_transactions
UNION ALL SELECT DISTINCT 'user_profiles', seq, key, value, ts FROM user_profiles
UNION ALL SELECT DISTINCT 'user_purchases', seq, key, value, ts FROM user_purchases
"""

ENRICH_PURCHASES_STREAM = (
    CHANGES
    + """
SELECT 'left' AS output, seq, key,
       CASE WHEN profile IS NOT NULL THEN 'Purchase= ' || value || ', UserInfo = [' || profile || ']'
            ELSE 'Purchase=' || value || ',UserInfo=null' END AS value
FROM at_purchase
UNION ALL
SELECT 'inner' AS output, seq, key, 'Purchase=' || value || ', UserInfo = [' || profile || ']' AS value
FROM at_purchase WHERE profile IS NOT NULL
"""
)

PURCHASES_BY_COLOUR = """
WITH votes AS (
    SELECT seq, string_split(value, ',')[1] AS key, string_split(value, ',')[2] AS colour FROM colour_votes
), latest AS (
    SELECT key, arg_max(colour, seq) AS colour FROM votes WHERE colour IN ('red', 'green', 'blue') GROUP BY key
), bought AS (
    SELECT DISTINCT seq, key FROM user_purchases WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT coalesce(colour, 'none') AS colour, count(*) AS purchases, count(DISTINCT key) AS buyers
FROM bought LEFT JOIN latest USING (key) GROUP BY ALL
"""

USER_OVERVIEW = CHANGES + """
, votes AS (
    SELECT seq, string_split(value, ',')[1] AS key, string_split(value, ',')[2] AS colour FROM colour_votes
), latest AS (
    SELECT key, arg_max(colour, seq) AS colour FROM votes WHERE colour IN ('red', 'green', 'blue') GROUP BY key
), bought AS (
    SELECT key, count(*) AS purchases, arg_max(value, seq) AS last_purchase FROM facts GROUP BY key
)
SELECT key AS "user", profile, colour, coalesce(purchases, 0) AS purchases, last_purchase
FROM current FULL JOIN latest USING (key) FULL JOIN bought USING (key)
"""

BY_QUERY = {
    "user_overview": USER_OVERVIEW,
    "backfill_purchases_stream": BACKFILL_PURCHASES,
    "erase_deleted_profiles": ERASE_DELETED_PROFILES,
    "purchases_by_colour": PURCHASES_BY_COLOUR,
    "current_profiles": CURRENT_PROFILES,
    "compacted_profile_log": COMPACTED_PROFILE_LOG,
    "enrich_purchases_inner": ENRICH_PURCHASES_INNER,
    "enrich_purchases_left": ENRICH_PURCHASES_LEFT,
    "enrich_purchases_snapshot_inner": ENRICH_PURCHASES_SNAPSHOT_INNER,
    "enrich_purchases_snapshot_left": ENRICH_PURCHASES_SNAPSHOT_LEFT,
    "unmatched_purchases": UNMATCHED_PURCHASES,
    "enrichment_drift": ENRICHMENT_DRIFT,
    "profile_history": PROFILE_HISTORY,
    "orphan_profile_deletes": ORPHAN_PROFILE_DELETES,
    "live_profiles_changelog": LIVE_PROFILES_CHANGELOG,
    "purchases_per_user": PURCHASES_PER_USER,
    "profile_purchase_log_export": PROFILE_PURCHASE_LOG_EXPORT,
    "read_record_log": READ_RECORD_LOG,
    "current_profiles_stream": CURRENT_PROFILES,
    "records_from_position": RECORDS_FROM_POSITION,
    "enrich_purchases_stream": ENRICH_PURCHASES_STREAM,
    "profiles_upsert_merge": CURRENT_PROFILES,
}
