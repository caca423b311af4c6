"""Shared utilities for corpus operators: deduplication by id, checkpointing, chunking and batched shuffles."""
