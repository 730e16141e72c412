"""Run any job from the command line, with ``python -m spendlens`` or through ``spark-submit``."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlens.jobs import get_all_jobs
from spendlens.operators.selection import Selection
from spendlens.session import session_builder
from spendlens.sinks.tables import write_table
from spendlens.workspace import get_job_folder

type Jobs = Mapping[str, Callable[..., DataFrame]]

# Maps a job parameter's type annotation to argparse options. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime.date: {"type": datetime.date.fromisoformat},
    datetime.date | None: {"type": datetime.date.fromisoformat},
    str: {},
    str | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    Sequence[str] | None: {"nargs": "+"},
    Mapping[str, int] | None: {"type": json.loads, "metavar": "JSON"},
}
_SELECTION_PARAMS = inspect.signature(Selection).parameters


def _get_job_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters except the session and directories, expanding ``selection`` into its fields."""
    params = dict(inspect.signature(job).parameters)
    if params.pop("selection", None):
        params |= _SELECTION_PARAMS
    return [
        param
        for name, param in params.items()
        if name not in ("spark", "data_dir", "output_dir")
    ]


def _spark_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"'{text}' is not KEY=VALUE")
    return key, value


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter. Defaults to all reporting jobs."""
    parser = argparse.ArgumentParser(
        prog="spendlens", description="Media spend reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "output_dir", help="the job writes below a folder of its own name in here"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_spark_setting,
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for param in _get_job_params(job):
            if param.annotation in _ARGPARSE_KWARGS_BY_TYPE:
                flag = "--" + param.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help="default: %(default)s",
                    **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
                )
    return parser


def run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data_dir: str,
    output_dir: str,
    **job_kwargs,
) -> DataFrame:
    """Run a job. If it does not write its own output, save the returned DataFrame as the ``result`` table."""
    params = inspect.signature(job).parameters
    if "selection" in params:
        job_kwargs["selection"] = Selection(
            **{name: job_kwargs.pop(name, None) for name in _SELECTION_PARAMS}
        )
    if "output_dir" in params:
        return job(spark, data_dir, output_dir, **job_kwargs)
    return write_table(
        job(spark, data_dir, **job_kwargs),
        get_job_folder(spark, output_dir, job.__name__),
        "result",
    )


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the job specified on the command line and show the first rows of its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spendlens").setLevel(logging.INFO)
    spark = session_builder(
        f"spendlens {args['job'].__name__}", dict(args.pop("conf"))
    ).getOrCreate()
    run(spark, **args).show()
