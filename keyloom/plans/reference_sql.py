"""All reference SQL by query name, for tests that compare each job with it."""

from keyloom.plans import balances_sql, colours_sql, enrichment_sql, incremental_sql, wordcount_sql


def by_query() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) of every query that has one."""
    out: dict[str, str] = {}
    for module in (wordcount_sql, balances_sql, colours_sql, enrichment_sql, incremental_sql):
        out.update(module.BY_QUERY)
    return out
