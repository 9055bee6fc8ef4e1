"""Reference SQL (DuckDB dialect) kept beside the jobs it states, for testing them.

A file may include another with ``{name}``, replaced by that file's text (as a subquery).
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def load_sql(name: str, package: str = "listingmesh.plans") -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: _strip_comments(load_sql(m.group(1), package)), text)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))
