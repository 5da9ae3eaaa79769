"""Readers and writers for Parquet tables, topics, JSON messages, CSV and JSON Lines files, and shared storage."""
