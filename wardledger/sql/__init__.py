"""Reference DuckDB SQL defining the results that the named queries return or approximate.

Each statement lives in the `sql` directory of its query's package. It is written for clarity and
small tables, shares no logic with the Spark code, and provides the expected results in tests.
"""

from importlib.resources import files

from wardledger.functions.text import WHITESPACE

_WHITESPACE_SQL = "concat({})".format(
    ", ".join(f"chr({ord(char)})" for char in WHITESPACE)
)


def statement(package: str, name: str) -> str:
    """Load statement `name` from a package such as `audits` and return it as runnable SQL."""
    path = files("wardledger").joinpath(package, "sql", f"{name}.sql")
    return with_shared_views(path.read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    """Combine `shared_views.sql` and a query into one statement, and substitute `:spaces`."""
    views_sql = files(__name__).joinpath("shared_views.sql").read_text(encoding="utf-8")
    return f"{views_sql}\nSELECT * FROM (\n{query}\n)".replace(
        ":spaces", _WHITESPACE_SQL
    )
