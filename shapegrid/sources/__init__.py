"""Readers and writers: Parquet tables, text files, object files and relational databases."""
