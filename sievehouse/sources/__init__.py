"""Readers for tables, raw text files, word lists and streams."""
