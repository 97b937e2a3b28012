"""Brute-force reference implementations of some corpus queries in plain DuckDB SQL."""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the reference SQL for the query `name`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
