"""Deduplication of documents, passages and vectors."""
