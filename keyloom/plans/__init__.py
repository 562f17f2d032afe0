"""The jobs: word counts, colour votes, account balances and purchase enrichment.

Each job is a function from input DataFrames to a result DataFrame.  The
``run_*`` functions in :mod:`keyloom.plans.jobs` wrap them with reading,
quarantine of bad records and writing, for use as scheduled batch jobs.
"""
