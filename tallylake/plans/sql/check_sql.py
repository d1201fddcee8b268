"""Load the SQL check statements that live beside the query code."""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("tallylake.plans.sql").joinpath(name).read_text()


def statement(name: str) -> str:
    """The full statement for query ``name``: the layer CTEs plus its final SELECT."""
    return _read("layers.sql") + "\n" + _read(f"{name}.sql")


def statement_with(final_select: str) -> str:
    """The layer CTEs followed by a caller's final SELECT."""
    return _read("layers.sql") + "\n" + final_select


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files("tallylake.plans.sql").iterdir()
        if p.name.endswith(".sql") and p.name != "layers.sql"
    )


def all_checks() -> dict[str, str]:
    return {n: statement(n) for n in names()}
