"""Readers for landing tables (Parquet) and raw CSV drops."""
