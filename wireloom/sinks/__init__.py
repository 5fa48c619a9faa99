"""Sinks for transactional Parquet tables and relational databases."""
