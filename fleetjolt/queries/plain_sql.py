"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favour readability over scalability and share no code with the Spark implementation. A statement
can declare dependencies on other statements in its first line, e.g. ``-- uses: anchors, incident_frames``.
"""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists. Approximate queries and fitted models have no reference SQL."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` as a self-contained statement, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
