"""DuckDB reference queries that define the expected output of each job or report.

The queries live in ``sql`` folders next to the Spark code, one per result. They are not built to
scale and share no code with the jobs, which makes them an independent check on small datasets.
"""

from importlib.resources import files

_PACKAGES = ("wireloom.plans", "wireloom.streaming")


def with_shared_ctes(statement: str) -> str:
    """Build a complete query by prepending shared CTEs (records, flows, etc.) to ``statement``."""
    shared_ctes = (
        files("wireloom.domain").joinpath("terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement}\n)"


def load_equivalent_queries() -> dict[str, str]:
    """Load the reference queries, keyed by function name. Input tables must exist as views."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    }
