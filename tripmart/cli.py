"""Command-line interface: ``python -m tripmart <job> <source> [options]``.

Each job's options and help text are generated from its signature and docstring, which keeps them in sync.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.catalogue import JOBS
from tripmart.period import DEFAULT_PERIOD, Period
from tripmart.plans.end_to_end import STAGES
from tripmart.session import build_session
from tripmart.sources.csv_files import write_csv_result
from tripmart.sources.inputs import Inputs, MissingInputsError
from tripmart.streaming.runner import AVAILABLE_NOW, Pace
from tripmart.warehouse.constraints import IntegrityError
from tripmart.warehouse.tables import UnfinishedLoadError, Warehouse

log = logging.getLogger(__name__)

# Options whose type cannot be inferred from their default value.
SPECIAL_OPTIONS = {
    "output_dir": {
        "help": "where the job writes; by default a new folder under spark.checkpoint.dir"
    },
    "paths": {
        "nargs": "+",
        "help": "the Parquet trip files; by default those of the input folder",
    },
    "stages": {"nargs": "+", "choices": list(STAGES), "help": "run only these stages"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that is not learned from, or not archived",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print or save its result, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        result_df = _run_job(build_session(), args)
    except (MissingInputsError, IntegrityError, UnfinishedLoadError) as error:
        log.error("%s", error)
        return 1
    if args.csv_dir:
        write_csv_result(result_df, args.csv_dir, args.job)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def _run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    job = JOBS[args.job]
    inputs = Inputs(spark, args.source, args.period, args.zone_csv)
    has_trips = not inputs.missing("raw_trips", every_month=False)
    source = (
        inputs if has_trips or not Warehouse.exists(spark, args.source) else args.source
    )
    if "pace" in _get_job_options(job):
        args.pace = Pace(args.files_per_batch, args.every)
    return job(
        spark, source, **{name: getattr(args, name) for name in _get_job_options(job)}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart", description="A taxi trip warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source",
            help="the input folder or, for a report, the output folder of a load",
        )
        subparser.add_argument(
            "--period",
            type=Period.parse,
            default=DEFAULT_PERIOD,
            help="pickups to keep (default: %(default)s)",
        )
        subparser.add_argument(
            "--zone-csv", help="a zone lookup file that lies outside the input folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=30,
            metavar="ROWS",
            help="how many result rows to print",
        )
        subparser.add_argument(
            "--csv-dir",
            help="write the result here instead: as <job>.csv or, if large, in parts",
        )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_option(parser: ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
        parser.add_argument(
            "--every",
            help="keep running and look for files this often, such as '1 minute'",
        )
    elif name in SPECIAL_OPTIONS:
        parser.add_argument(flag, default=default, **SPECIAL_OPTIONS[name])
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )
