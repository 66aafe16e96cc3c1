"""Named jobs: each function takes ``(spark, root)`` — ``root`` is the folder
holding the input tables — and returns the job's result DataFrame.  Streaming
jobs run to completion over what the source holds and return the table they
wrote.  A ``<job>.sql`` file beside a module states the job's result in
DuckDB SQL over the same tables; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str | None:
    """DuckDB SQL stating the result of job ``name``, if there is one."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def check_sql_all() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in folder.iterdir()
        if p.name.endswith(".sql")
    }
