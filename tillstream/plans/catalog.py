"""Discovery of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

AREAS = (
    "publishing",
    "ingest",
    "reports",
    "upkeep",
    "monitoring",
    "insights",
    "live",
    "estimates",
    "predictions",
)

# Views shared by several SQL statements, ordered with dependencies first.
_SHARED_VIEWS = ("payload_members", "parsed_messages", "stored_sales", "basket_items")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, ordered by area."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def statement(name: str) -> str:
    """Load the DuckDB query in `<name>.sql` (e.g. "reports/sales_summary"), adding the views it uses as CTEs."""
    query, ctes = _read_sql_file(name), []
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", "\n".join([query, *ctes])):
            ctes.insert(0, f"{view} AS MATERIALIZED (\n{_read_sql_file(view)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
