"""DuckDB SQL stating the result of relations that plain SQL can express.

Each statement reads the raw tables registered as views under their own names.
They serve as independent re-statements of the jobs in the test suite.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
