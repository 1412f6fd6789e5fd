"""Plain-SQL statements of what the exact jobs return, for cross-checking in DuckDB.

Each statement lives in a ``.sql`` file beside the code it describes and reads
the stored tables as views named after them (``game_feeds``,
``schedule_docs``, ``release_pitches``, ``prediction_log``,
``model_versions``).  ``{name}`` placeholders splice in another statement as
a sub-query, e.g. silver pitch rows derived from the feed documents.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_FOLDERS = [os.path.join(_HERE, "sources", "sql"), os.path.join(_HERE, "operators", "sql")]
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def _path(name: str) -> str:
    for folder in _FOLDERS:
        p = os.path.join(folder, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def names() -> list[str]:
    out = []
    for folder in _FOLDERS:
        out += [f[:-4] for f in sorted(os.listdir(folder)) if f.endswith(".sql") and not f.startswith("_")]
    return out


def load(name: str) -> str:
    """The statement for ``name`` with its placeholders expanded."""
    with open(_path(name)) as fh:
        text = fh.read().strip().rstrip(";")
    return _PLACEHOLDER.sub(lambda m: f"({load(m.group(1))})", text)


def statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
