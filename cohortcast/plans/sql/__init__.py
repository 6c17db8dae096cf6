"""DuckDB statements of what several jobs return, used by the test suite.

Each ``<name>.sql`` file holds the final SELECT of one job. Files that start
with ``-- with: cohort`` are read after the shared cohort definitions in
``cohort_base.sql``, which name the cohort pairs, members, window views,
member weeks, activation rows and daily features.
"""

from __future__ import annotations

from importlib import resources

_MARK = "-- with: cohort"


def load(name: str) -> str:
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if body.startswith(_MARK):
        base = resources.files(__package__).joinpath("cohort_base.sql").read_text()
        return f"WITH {base.strip()}\n{body[len(_MARK):].strip()}"
    return body


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "cohort_base.sql"
    )
