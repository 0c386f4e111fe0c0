"""Readers and writers: table folders, the Parquet catalog store and JDBC."""
