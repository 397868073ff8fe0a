"""DuckDB reference SQL for the named queries."""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{([\w/]+)\}\}")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (
        entry.name for entry in _SQL_FOLDER.iterdir() if entry.name.endswith(".sql")
    )
    return sorted(name.removesuffix(".sql") for name in filenames)


def load_sql(name: str) -> str:
    """Load `sql/<name>.sql`, recursively replacing each `{{other}}` with that file's SQL."""
    sql = _SQL_FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql)
