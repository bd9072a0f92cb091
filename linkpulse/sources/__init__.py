"""Readers and writers at the edges of the jobs: Parquet, JDBC and click topics."""
