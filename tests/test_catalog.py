from pathlib import Path

from salesflow.plans.catalog import named_queries
from salesflow.plans.statements import list_sql_queries


def test_every_sql_query_is_registered_in_catalog():
    assert set(list_sql_queries()) <= set(named_queries())


def test_readme_documents_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in readme
