"""CLI entry point. Run with ``python -m sievehouse.llm`` or pass this file to ``spark-submit``."""

from sievehouse.llm.cli import main

main()
