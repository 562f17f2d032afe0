"""Column expressions with the exact text, JSON and time rules of the jobs."""
