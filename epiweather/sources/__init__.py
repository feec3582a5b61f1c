"""Readers and writers: feed tables, CSV files and JDBC databases."""
