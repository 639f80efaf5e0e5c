"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

Each is stored in the `sql` folder of its query's package and references the input tables by name. It may also
reference the shared CTEs below, which are prepended to it.
"""

from importlib.resources import files

SHARED_CTES = (
    ("meterhouse.cleaning", "judged_trips"),
    ("meterhouse.cleaning", "valid_trips"),
    ("meterhouse.cleaning", "timed_trips"),
    ("meterhouse.warehouse", "stg_trips"),
    ("meterhouse.warehouse", "payment_names"),
    ("meterhouse.plans", "newest_issues"),
)


def build_duckdb_sql(package: str, name: str) -> str:
    """Return the query in a package's `sql/<name>.sql` with the shared CTEs prepended."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_file(cte_package, cte_name)})"
        for cte_package, cte_name in SHARED_CTES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(package, name)})"


def _read_sql_file(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
