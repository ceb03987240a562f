"""Named Parquet tables on shared storage, and scratch storage for intermediate results."""
