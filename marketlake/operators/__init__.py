"""Reusable table operators: quality filters, dedup, aggregation, ranking."""
