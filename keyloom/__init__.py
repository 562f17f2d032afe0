"""keyloom: keyed event logs and the tables derived from them, on Spark.

The library turns keyed record logs (a sequence position, a nullable key, a
nullable text value and an arrival time) into tables: word frequencies, users
per current favourite colour with retraction of changed votes, account
balances folded from JSON transactions, and purchases enriched with the buyer
profile that was in force when each purchase arrived.  Every job is a plain
``DataFrame -> DataFrame`` function over named columns; the same logic backs
the batch jobs, the incremental daily merges and the Structured Streaming
jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
