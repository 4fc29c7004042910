"""Readers: Parquet tables, drifting monthly files, CSV with missing-value tokens, image files."""
