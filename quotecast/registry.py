"""Registry of the jobs available from the command line."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

JobFunction = Callable[..., DataFrame]


@dataclass(frozen=True)
class Job:
    """A function taking `(spark, input_dir, **settings)` and its settings for a full-size run."""

    run: JobFunction
    full_size: Mapping[str, Any]


JOBS: dict[str, Job] = {}


def job(**full_size_settings: Any) -> Callable[[JobFunction], JobFunction]:
    """Register the decorated function as a command-line job, leaving it unchanged.

    Model jobs default to small models that train quickly on the full dataset.
    `full_size_settings` holds the tuned settings that override those defaults under `--size full`.
    """

    def register(function: JobFunction) -> JobFunction:
        JOBS[function.__name__] = Job(function, full_size_settings)
        return function

    return register
