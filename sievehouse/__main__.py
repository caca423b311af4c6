"""CLI entry point, run with ``python -m sievehouse`` or as the ``spark-submit`` application file."""

from sievehouse.cli import main

main()
