"""Reusable operators: validation, flattening, upsert, history, checks, ranking."""
