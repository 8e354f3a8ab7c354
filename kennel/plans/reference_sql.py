"""DuckDB SQL stating what each batch job returns, used to test the jobs.

Each ``sql/<job>.sql`` file is one SELECT over views named after the input
tables (``users``, ``pet_activities``, ``pet_health``, ``feed_lines``).
``sql/consolidated_table.sql`` holds the shared definitions (cleaned log,
consolidated table) and is prefixed to every statement.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "consolidated_table"


def _read(name: str) -> str:
    return resources.files("kennel.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full statement for job ``name``: shared definitions, then its SELECT.

    A statement with its own WITH clause continues the shared one.
    """
    body = _read(name).lstrip()
    prefix = _read(PREFIX).rstrip()
    if body.startswith("WITH RECURSIVE"):
        body = "," + body[len("WITH RECURSIVE"):]
        prefix = prefix.replace("WITH unified AS", "WITH RECURSIVE unified AS", 1)
    elif body[:4].upper() == "WITH":
        body = "," + body[4:]
    return prefix + "\n" + body


def reference_sql_names() -> list[str]:
    folder = resources.files("kennel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] != PREFIX)


def reference_sql_all() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
