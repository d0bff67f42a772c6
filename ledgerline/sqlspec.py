"""Plain-SQL statements of what each query returns.

Beside the operator code lie ``<query>.sql`` files: DuckDB SQL over the bank
tables (registered as views under their table names) written in the most
direct relational form. They document each query's meaning and serve as test
oracles for the DataFrame plans, which are shaped for scale instead.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ["operators", "sources", "streaming", "plans"]


def sql_for(name: str) -> str:
    """The SQL statement that specifies query ``name``.

    ``{{other}}`` inside a statement stands for the statement of query
    ``other``, so composite queries reuse the parts they are made of.
    """
    for folder in _FOLDERS:
        path = os.path.join(_HERE, folder, f"{name}.sql")
        if os.path.exists(path):
            with open(path, encoding="utf-8") as handle:
                text = handle.read()
            return re.sub(r"\{\{(\w+)\}\}", lambda m: "\n" + sql_for(m.group(1)) + "\n", text)
    raise KeyError(name)


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        path = os.path.join(_HERE, folder)
        names += [f[:-4] for f in os.listdir(path) if f.endswith(".sql")]
    return sorted(names)
