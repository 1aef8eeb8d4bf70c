"""Command-line interface: `python -m quotecast JOB --input FOLDER --output FOLDER`."""

import argparse
import ast
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Mapping, Sequence
from typing import Any

from quotecast import plans, streaming
from quotecast.learning.ledger import UnfinishedError
from quotecast.plans.modelling.presets import scale_to_medium
from quotecast.registry import JOBS, Job
from quotecast.reporting import LOGGER, report
from quotecast.session import build_session
from quotecast.sources.stores import save_table
from quotecast.workspace import clear_scratch

# Exit code for a job that stopped at `max_fits` (EX_TEMPFAIL, "temporary failure").
EXIT_CODE_RETRY = 75


def discover_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(JOBS.items()))


def resolve_job_settings(
    job: Job, size: str, overrides: Sequence[str] = ()
) -> dict[str, Any]:
    """Return the job's settings for the `size` preset, with overrides like `trees.rounds=200`."""
    parameters = inspect.signature(job.run).parameters.values()
    settings = {p.name: p.default for p in parameters if p.kind is p.KEYWORD_ONLY}
    settings |= {
        "quick": {},
        "medium": scale_to_medium(job.full_size),
        "full": job.full_size,
    }[size]
    for override in overrides:
        path, separator, raw_value = override.partition("=")
        if not separator:
            raise ValueError(f"{override!r} is not of the form NAME=VALUE")
        settings = _apply_override(settings, path.split("."), _parse_value(raw_value))
    return settings


def _apply_override(config: Any, path: Sequence[str], value: Any) -> Any:
    if not path:
        return value
    name, *rest = path
    if isinstance(config, Mapping) and name in config:
        return {**config, name: _apply_override(config[name], rest, value)}
    if dataclasses.is_dataclass(config) and hasattr(config, name):
        return dataclasses.replace(
            config, **{name: _apply_override(getattr(config, name), rest, value)}
        )
    raise ValueError(f"there is no setting named {name!r}")


def _parse_value(text: str) -> Any:
    """Parse a Python literal, `true` or `false`, falling back to the raw string."""
    try:
        return ast.literal_eval(
            text.capitalize() if text in ("true", "false") else text
        )
    except (SyntaxError, ValueError):
        return text


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quotecast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description, settings = inspect.getdoc(job.run), resolve_job_settings(
            job, "quick"
        )
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            epilog="\n".join(
                ["settings:", *(f"  {k} = {v}" for k, v in settings.items())]
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.add_argument(
            "--input", required=True, help="folder of Parquet or CSV tables"
        )
        command.add_argument(
            "--output", required=True, help="folder for everything the job writes"
        )
        command.add_argument(
            "--size",
            choices=("quick", "medium", "full"),
            default="quick",
            help="models that fit in seconds, in minutes, or with the tuned settings",
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="change a setting",
        )
        if "seed" in settings:
            command.add_argument(
                "--seed", dest="set", action="append", type="seed={}".format
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, log its reports, and save the returned DataFrame as `result`."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        settings = resolve_job_settings(job, args.size, args.set)
    except ValueError as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job.run).parameters:
        settings["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    report("run", job=args.job, size=args.size, **settings)
    spark = build_session()
    try:
        save_table(job.run(spark, args.input, **settings), f"{args.output}/result")
    except UnfinishedError as limit_error:
        parser.exit(EXIT_CODE_RETRY, f"{limit_error}\n")
    finally:
        clear_scratch(spark)
