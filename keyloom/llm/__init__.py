"""Preparing text, pages and vectors for training language models.

Every operator takes DataFrames and returns DataFrames; :mod:`keyloom.llm.queries`
applies them to the tables of one folder.  The operators that run Python on
the executors need this package there (``--py-files``).
"""
