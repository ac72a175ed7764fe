"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

The statements are in the ``sql`` folder next to each job's code. They concisely specify a job's output, and the
tests validate the Spark plans against them. ``$name`` includes the contents of ``name.sql``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """Read ``<name>.sql`` and recursively expand its includes."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/**/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace every ``$name`` with the statement of that name."""
    return re.sub(r"\$([a-z_]+)", lambda match: load_statement(match[1]), sql).strip()


def list_sql_jobs() -> list[str]:
    """List the jobs that have reference SQL. The others do estimation or model fitting that SQL cannot express."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))
