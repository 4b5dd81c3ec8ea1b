"""Load reference SQL queries used to verify job results on a second engine.

Each ``.sql`` file sits next to the code that it describes and is written for DuckDB over views
named after the input tables. A ``${name}`` placeholder expands to ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str) -> str:
    """Return the query in ``name.sql``, with its placeholders expanded recursively."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    text = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", text)
