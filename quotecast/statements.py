"""Reference SQL statements that define the jobs' expected output, in DuckDB's dialect.

Each is stored next to its job as `<job>.sql` and references the input tables by name. They are
an independent specification: the library never runs them, and the tests compare against them.
"""

from pathlib import Path


def get_job_statements() -> dict[str, str]:
    """Return the reference SQL statement of every job that has one, keyed by job name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
