"""Reference SQL (DuckDB) for the balance jobs.

The common steps parse each distinct keyed record: the value must be a JSON
object with ``amount`` and ``time``; the amount is read leniently into a
BIGINT; the time must be a strict ``YYYY-MM-DDTHH:MM:SS[.f]Z`` string and
becomes epoch milliseconds, rounded down.
"""

PARSED = r"""
WITH recs AS (
    SELECT DISTINCT seq, key, value, ts FROM bank_transactions
    WHERE key IS NOT NULL AND value IS NOT NULL
), valid_json AS (
    SELECT seq, key, value, ts, CASE WHEN json_valid(value) THEN value END AS j FROM recs
), doc AS (
    SELECT seq, key, value, ts, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj,
           COALESCE(json_type(j) = 'OBJECT', false) AS is_object
    FROM valid_json
), fields AS (
    SELECT seq, key, value, ts, is_object,
           json_exists(obj, '$.amount') AS has_amount,
           json_exists(obj, '$.time') AS has_time,
           json_type(obj, '$.amount') AS amount_type,
           json_extract_string(obj, '$.amount') AS amount_text,
           CASE WHEN json_type(obj, '$.time') = 'VARCHAR' THEN json_extract_string(obj, '$.time') END AS time_text
    FROM doc
), timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                 AND TRY_CAST(substr(time_text, 1, 10) AS DATE) IS NOT NULL
                 AND CAST(substr(time_text, 12, 2) AS INTEGER) < 24
                 AND CAST(substr(time_text, 15, 2) AS INTEGER) < 60
                 AND CAST(substr(time_text, 18, 2) AS INTEGER) < 60
           THEN (CAST(substr(time_text, 1, 10) AS DATE) - DATE '1970-01-01') * CAST(86400000 AS BIGINT)
                + CAST(substr(time_text, 12, 2) AS BIGINT) * 3600000
                + CAST(substr(time_text, 15, 2) AS BIGINT) * 60000
                + CAST(substr(time_text, 18, 2) AS BIGINT) * 1000
                + CASE WHEN length(time_text) > 20
                       THEN CAST(rpad(substr(regexp_extract(time_text, '\.(\d+)Z', 1), 1, 3), 3, '0') AS BIGINT)
                       ELSE 0 END
           END AS time_ms
    FROM fields
), checked AS (
    SELECT seq, key, value, ts,
           CASE WHEN NOT is_object THEN 'not a json object'
                WHEN NOT has_amount THEN 'missing amount'
                WHEN NOT has_time THEN 'missing time'
                WHEN time_ms IS NULL THEN 'bad time' END AS reason,
           COALESCE(CASE amount_type
                        WHEN 'BIGINT' THEN TRY_CAST(amount_text AS BIGINT)
                        WHEN 'UBIGINT' THEN TRY_CAST(amount_text AS BIGINT)
                        WHEN 'DOUBLE' THEN COALESCE(TRY_CAST(trunc(TRY_CAST(amount_text AS DECIMAL(38, 9))) AS BIGINT),
                                                    TRY_CAST(trunc(TRY_CAST(amount_text AS DOUBLE)) AS BIGINT))
                        WHEN 'VARCHAR' THEN COALESCE(TRY_CAST(trunc(TRY_CAST(amount_text AS DECIMAL(38, 9))) AS BIGINT),
                                                     TRY_CAST(trunc(TRY_CAST(amount_text AS DOUBLE)) AS BIGINT))
                        WHEN 'BOOLEAN' THEN CASE WHEN amount_text = 'true' THEN 1 ELSE 0 END
                    END, 0) AS amount,
           time_ms
    FROM timed
), parsed AS (
    SELECT seq, key AS account, amount, time_ms, CAST(timezone('UTC', ts) AS DATE) AS day
    FROM checked WHERE reason IS NULL
)
"""


def _instant_text(ms: str) -> str:
    return (
        f"strftime(epoch_ms({ms}), '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN {ms} % 1000 = 0 THEN 'Z' ELSE '.' || lpad(CAST({ms} % 1000 AS VARCHAR), 3, '0') || 'Z' END"
    )


BALANCES = (
    PARSED
    + """, balances AS (
    SELECT account, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS balance,
           greatest(max(time_ms), 0) AS ms
    FROM parsed GROUP BY account
)
"""
)

PARSED_TRANSACTIONS = PARSED + "SELECT seq, account, amount, time_ms FROM parsed"

REJECTED_TRANSACTIONS = PARSED + "SELECT seq, key AS account, value, reason FROM checked WHERE reason IS NOT NULL"

ACCOUNT_BALANCES = BALANCES + f"SELECT account, count, balance, {_instant_text('ms')} AS time FROM balances"

ACCOUNT_BALANCES_JSON = (
    BALANCES
    + "SELECT account AS key, '{\"count\":' || count || ',\"balance\":' || balance || ',\"time\":\"' || "
    + _instant_text("ms")
    + " || '\"}' AS value FROM balances"
)

ACCOUNT_BALANCES_CHANGELOG = (
    PARSED
    + """, running AS (
    SELECT seq, account,
           CAST(count(*) OVER w AS BIGINT) AS count,
           CAST(sum(amount) OVER w AS BIGINT) AS balance,
           greatest(max(time_ms) OVER w, 0) AS ms
    FROM parsed
    WINDOW w AS (PARTITION BY account ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""
    + f"SELECT seq, account, count, balance, {_instant_text('ms')} AS time FROM running"
)

ACCOUNT_DAILY_TOTALS = (
    PARSED
    + """SELECT account, CAST(DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS total
FROM parsed GROUP BY 1, 2"""
)

TOP_ACCOUNTS_BY_BALANCE = (
    BALANCES
    + """SELECT CAST(row_number() OVER (ORDER BY balance DESC, account ASC) AS INTEGER) AS rank, account, balance
FROM balances ORDER BY balance DESC, account ASC LIMIT 10"""
)

OVERDRAWN_ACCOUNTS = (
    PARSED
    + """, running AS (
    SELECT seq, account,
           sum(amount) OVER (PARTITION BY account ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM parsed
)
SELECT account, min(seq) AS first_seq, CAST(min(balance) AS BIGINT) AS min_balance
FROM running WHERE balance < 0 GROUP BY account"""
)

LATE_TRANSACTIONS = (
    PARSED
    + """, seen AS (
    SELECT seq, account, time_ms,
           max(time_ms) OVER (PARTITION BY account ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ms
    FROM parsed
)
SELECT seq, account, time_ms, before_ms - time_ms AS behind_ms FROM seen WHERE before_ms > time_ms"""
)

REPEATED_TRANSACTIONS = """
WITH recs AS (
    SELECT DISTINCT seq, key, value FROM bank_transactions WHERE key IS NOT NULL AND value IS NOT NULL
), firsts AS (
    SELECT seq, key, min(seq) OVER (PARTITION BY key, value) AS first_seq FROM recs
)
SELECT seq, key AS account, first_seq FROM firsts WHERE seq > first_seq
"""

DAILY_CLOSING_BALANCES = (
    PARSED
    + """, running AS (
    SELECT seq, account, day,
           CAST(count(*) OVER w AS BIGINT) AS count,
           CAST(sum(amount) OVER w AS BIGINT) AS balance,
           greatest(max(time_ms) OVER w, 0) AS ms,
           row_number() OVER (PARTITION BY account, day ORDER BY seq DESC) AS from_close
    FROM parsed
    WINDOW w AS (PARTITION BY account ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""
    + f"SELECT account, day, count, balance, {_instant_text('ms')} AS time FROM running WHERE from_close = 1"
)

# The audit point used by the registered run: midway between the first and last seq.
MIDPOINT = "(SELECT (min(seq) + max(seq)) // 2 FROM bank_transactions)"

BALANCES_AS_OF = ACCOUNT_BALANCES.replace(
    "FROM bank_transactions\n    WHERE key IS NOT NULL", f"FROM bank_transactions\n    WHERE seq <= {MIDPOINT} AND key IS NOT NULL"
)
assert MIDPOINT in BALANCES_AS_OF

MISBOOKED_TRANSACTIONS = PARSED.replace("WHERE key IS NOT NULL AND value IS NOT NULL", "WHERE value IS NOT NULL") + """
, named AS (
    SELECT key, amount, CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name
    FROM checked WHERE reason IS NULL
), misbooked AS (
    SELECT * FROM named WHERE name IS NOT NULL AND key IS DISTINCT FROM name
), sides AS (
    SELECT key AS account, amount AS wrong, NULL::BIGINT AS missing FROM misbooked WHERE key IS NOT NULL
    UNION ALL SELECT name, NULL, amount FROM misbooked
)
SELECT account, count(wrong) AS wrong_count, CAST(coalesce(sum(wrong), 0) AS BIGINT) AS wrong_total,
       count(missing) AS missing_count, CAST(coalesce(sum(missing), 0) AS BIGINT) AS missing_total
FROM sides GROUP BY account
"""

BY_QUERY = {
    "misbooked_transactions": MISBOOKED_TRANSACTIONS,
    "parsed_transactions": PARSED_TRANSACTIONS,
    "rejected_transactions": REJECTED_TRANSACTIONS,
    "account_balances": ACCOUNT_BALANCES,
    "account_balances_json": ACCOUNT_BALANCES_JSON,
    "account_balances_changelog": ACCOUNT_BALANCES_CHANGELOG,
    "account_daily_totals": ACCOUNT_DAILY_TOTALS,
    "top_accounts_by_balance": TOP_ACCOUNTS_BY_BALANCE,
    "overdrawn_accounts": OVERDRAWN_ACCOUNTS,
    "late_transactions": LATE_TRANSACTIONS,
    "repeated_transactions": REPEATED_TRANSACTIONS,
    "balances_as_of": BALANCES_AS_OF,
    "daily_closing_balances": DAILY_CLOSING_BALANCES,
    "account_balances_stream": ACCOUNT_BALANCES,
    "account_balances_incremental": ACCOUNT_BALANCES,
}
