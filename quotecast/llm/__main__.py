"""CLI entry point for the corpus jobs: `python -m quotecast.llm JOB --input ... --output ...`."""

from quotecast.cli import main
from quotecast.llm.jobs import JOBS
from quotecast.registry import Job

if __name__ == "__main__":
    main(jobs={job_fn.__name__: Job(job_fn, {}) for job_fn in JOBS})
