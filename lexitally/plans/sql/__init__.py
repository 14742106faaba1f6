"""Reference SQL (DuckDB dialect) that states what several jobs return, for testing them.

``common.sql`` defines the documents, kept tokens, training counts, scores and predictions
directly from their definitions (scores use the direct per-token formula, not the rewrite the
Spark job uses). Each ``<name>.sql`` selects one job's result from those definitions.
"""

from __future__ import annotations

from importlib import resources


def common() -> str:
    return resources.files(__package__).joinpath("common.sql").read_text()


def reference_sql(name: str) -> str:
    return common() + "\n" + resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files(__package__)
    return sorted(
        p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "common.sql"
    )
