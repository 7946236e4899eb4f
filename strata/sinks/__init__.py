"""Loads into catalog tables, Parquet folders, JDBC tables and raw drops."""
