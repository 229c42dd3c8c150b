"""Readers and writers for tables, topics, text files, the database and the forecast service."""
