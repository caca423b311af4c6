"""Cleansing, curation and analysis of insurance network files, support chats and text corpora on Spark."""

__version__ = "0.2.0"
