"""The register's batch jobs, each a function of a session and the folder that holds the tables.

Where SQL can state a job's result, ``sql/<job>.sql`` does so in DuckDB's dialect, and the tests compare
the two.
"""

from importlib import resources


def equivalent_sql(job: str) -> str:
    """The DuckDB query that returns the same rows as the job does with its default arguments."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job}.sql")
        .read_text(encoding="utf-8")
    )
