"""Reference SQL (DuckDB dialect) stating what each job returns, for checking the Spark jobs.

Each ``sql/<job>.sql`` file holds the final query of one job; it is appended to
``sql/conformed.sql``, which defines the conformed monitoring tables as common
table expressions over views named after the raw inputs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("runwatch.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "conformed.sql")


def reference_sql(name: str) -> str:
    """The complete reference SQL of job ``name``."""
    folder = resources.files("runwatch.plans").joinpath("sql")
    prelude = folder.joinpath("conformed.sql").read_text(encoding="utf-8")
    body = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    if body[:4].upper() == "WITH":
        # The job's own common table expressions extend the prelude's WITH list.
        return prelude.rstrip() + ",\n" + body[4:].lstrip()
    return prelude.rstrip() + "\n" + body
