"""Utilities for locating and loading tokenizer definition files."""

import os
from pathlib import Path


def read_tokenizer_json(name_or_path: str) -> str:
    """Read a tokenizer's JSON definition from a path or a file name under ``TOKENIZER_DIR``.

    The file only needs to exist on the submitting machine, since its contents are sent to the tasks.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), name_or_path).read_text(
        encoding="utf-8"
    )
