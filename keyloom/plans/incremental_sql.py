"""Reference SQL (DuckDB) for the log of the daily merges.

After each day a table holds what all records up to that day make of it: every
word and account that occurred, and every user whose last record by position
is no delete.
"""

from keyloom.plans.balances_sql import PARSED
from keyloom.plans.wordcount_sql import TOKENS


def _days(table: str) -> str:
    return f"SELECT DISTINCT seq, CAST(ts AS DATE) AS day FROM {table}"


def _grown(name: str, table: str, keys: str, errors: str) -> str:
    """The log of a table whose keys stay once they occur; ``keys`` is (seq, key), ``errors`` is (seq)."""
    return f"""
SELECT d.day, '{name}' AS stored_table, d.records, d.errors, CAST(count(k.day) AS BIGINT) AS table_rows
FROM (SELECT day, count(*) AS records, count(e.seq) AS errors FROM ({_days(table)}) r LEFT JOIN ({errors}) e ON r.seq = e.seq GROUP BY day) d
LEFT JOIN (SELECT key, min(day) AS day FROM ({keys}) k JOIN ({_days(table)}) r ON r.seq = k.seq GROUP BY key) k ON k.day <= d.day
GROUP BY d.day, d.records, d.errors
"""


USERS = f"""
SELECT d.day, 'users' AS stored_table, d.records, CAST(0 AS BIGINT) AS errors, CAST(count(u.key) AS BIGINT) AS table_rows
FROM (SELECT day, count(*) AS records FROM ({_days("user_profiles")}) GROUP BY day) d
LEFT JOIN (
    SELECT a.day, p.key, arg_max_null(p.value, p.seq) AS profile
    FROM (SELECT DISTINCT CAST(ts AS DATE) AS day FROM user_profiles) a
    JOIN user_profiles p ON CAST(p.ts AS DATE) <= a.day AND p.key IS NOT NULL
    GROUP BY a.day, p.key
) u ON u.day = d.day AND u.profile IS NOT NULL
GROUP BY d.day, d.records
"""

DAILY_MERGE_RUN = " UNION ALL ".join(
    [
        _grown("words", "text_lines", TOKENS + "SELECT seq, token AS key FROM tokens", "SELECT DISTINCT seq FROM text_lines WHERE value IS NULL"),
        _grown(
            "balances",
            "bank_transactions",
            PARSED + "SELECT seq, key FROM checked WHERE reason IS NULL",
            PARSED + "SELECT seq FROM checked WHERE reason IS NOT NULL",
        ),
        USERS,
    ]
)

BY_QUERY = {"daily_merge_run": DAILY_MERGE_RUN}
