"""Plain SQL statements of what some queries compute, kept beside the jobs as executable specs.

Each ``sql/<name>.sql`` file states one result in portable SQL over the source tables registered
under their own names. A statement may embed another as ``${other_name}``. The test suite runs
these statements on an independent engine and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_EMBED = re.compile(r"\$\{([a-z_0-9]+)\}")


def names() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The statement ``name`` with every embedded statement expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _EMBED.sub(lambda m: load(m.group(1)), body).strip().rstrip(";")
