"""Sinks for files, catalog tables, databases, search indexes and tables that support upserts."""
