"""Readers: parquet tables, JSON documents and landing-zone text files."""
