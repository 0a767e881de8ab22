"""Load vocabulary files for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def read_vocabulary(path: str | os.PathLike | None, default_name: str) -> bytes:
    """Read the file at ``path``, falling back to ``default_name`` under TOKENIZER_DIR.

    The file is read on the driver and sent to the tasks, so executors need no local copy.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of {default_name}, or name its folder in TOKENIZER_DIR"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
