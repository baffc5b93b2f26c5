"""DuckDB statements stating what some jobs return, used to test them."""

from __future__ import annotations

from importlib import resources


def _files() -> list[str]:
    return [p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]


def statement(name: str) -> str:
    """The statement for ``name``: a ``<name>.sql`` file here, or one built in :mod:`.landed`."""
    from hirelake.plans.sql.landed import STATEMENTS

    if name in STATEMENTS:
        return STATEMENTS[name]
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the shipped statements."""
    from hirelake.plans.sql.landed import STATEMENTS

    return sorted(set(_files()) | set(STATEMENTS))
