"""Reusable table operators: cleansing, keep-first dedup, dimensions, facts, positions."""
