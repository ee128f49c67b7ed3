"""Load the reference SQL (DuckDB dialect) used to cross-check Spark query results.

Each package keeps one file per query in its ``sql`` folder. A file selects from the tables of a
dataset, or from the common table expressions (CTEs) in ``SHARED_DEFINITIONS``.
"""

from importlib.resources import files

SHARED_DEFINITIONS = (
    ("tripflow.operators", "curation_stages"),
    ("tripflow.sources", "zone_editions"),
)


def read_sql_file(package: str, name: str) -> str:
    """Read the named SQL file from a package, without adding the shared CTEs."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()


def load_sql(package: str, name: str) -> str:
    """Return the named query as a self-contained statement that includes the shared CTEs."""
    shared_ctes = ",\n".join(
        read_sql_file(*definition) for definition in SHARED_DEFINITIONS
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{read_sql_file(package, name)}\n)"
