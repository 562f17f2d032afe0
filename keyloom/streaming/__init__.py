"""Structured Streaming versions of the jobs.

Every job writes through :mod:`keyloom.streaming.batches`: each micro-batch
overwrites a folder named after its batch id, so a batch that is replayed
after a failure rewrites the same folder with the same rows, and output and
progress can never disagree.  Readers combine the folders into the current
table.  State lives under the query's checkpoint location, which must be on
a shared file system.
"""
