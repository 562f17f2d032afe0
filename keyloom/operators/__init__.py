"""Keyed stream and table operators built from DataFrame operations."""
