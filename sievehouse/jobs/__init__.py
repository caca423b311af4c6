"""Batch jobs that run plans, write and validate the outputs, and report results."""
