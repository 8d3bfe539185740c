"""Reference queries in DuckDB SQL for cross-checking job results.

Each package stores its queries in its ``sql`` directory, in files named after the jobs. The queries run against
views named after the input tables, cover the default period, and share no code with the jobs, so tests can use
them as an independent oracle. A query can include another with ``{package/name}``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

INCLUDE_PATTERN = re.compile(r"\{(\w+)/(\w+)\}")


def has_crosscheck(job: Callable) -> bool:
    """Return whether a job has a reference query. Estimates, samples and models cannot be reproduced in SQL."""
    return _get_sql_file(_get_job_package(job), job.__name__).is_file()


def crosscheck_sql(job: Callable) -> str:
    """Return the reference query for a job."""
    return with_shared_ctes(_read(_get_job_package(job), job.__name__))


def with_shared_ctes(query: str) -> str:
    """Wrap a query with the shared CTEs, such as ``clean``, ``facts`` and ``locations``."""
    return f"{_read('warehouse', 'shared_definitions')}\nFROM (\n{query}\n)"


def _read(package: str, name: str) -> str:
    sql = _get_sql_file(package, name).read_text(encoding="utf-8").strip()
    return INCLUDE_PATTERN.sub(lambda match: f"({_read(*match.groups())})", sql)


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(f"tripmart.{package}").joinpath("sql", f"{name}.sql")


def _get_job_package(job: Callable) -> str:
    return job.__module__.split(".")[1]
