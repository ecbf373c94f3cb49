"""Command-line interface: ``python -m curbwatch batch | run | stream | list``."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from curbwatch.batch import run_batch
from curbwatch.config import BatchConfig
from curbwatch.plans.catalog import Plan, all_plans
from curbwatch.plans.live import LIVE_JOBS, live_job
from curbwatch.plans.warehouse import Warehouse
from curbwatch.streaming.job import RESTART_INTERVAL_SECONDS, run_with_periodic_restart
from curbwatch.workspace import discarding_intermediates

# argparse options for plan parameters, keyed by type annotation. Other types are read as strings.
_PARAMETER_FORMATS = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD[THH:MM]"},
    Sequence[str]: {"nargs": "+"},
}
# Spark error conditions caused by a mistyped path, reported without a stack trace.
_PATH_ERRORS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("curbwatch").setLevel(logging.INFO)
    try:
        options.command(options)
    except AnalysisException as error:
        if error.getCondition() not in _PATH_ERRORS:
            raise
        raise SystemExit(f"curbwatch: {error.getMessage()}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbwatch", description="City sensor analytics on Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    batch = commands.add_parser(
        "batch", help="turn the four raw feeds into the three datasets"
    )
    batch.add_argument(
        "config", help="TOML file with input paths, output path and formats"
    )
    batch.set_defaults(command=_run_batch_command)

    run = commands.add_parser("run", help="run one named job over a warehouse folder")
    jobs = run.add_subparsers(required=True, metavar="job", help="a name from 'list'")
    for name, plan in all_plans().items():
        _add_plan_arguments(
            jobs.add_parser(name, description=_get_plan_summary(plan)), plan
        )

    stream = commands.add_parser(
        "stream", help="follow a warehouse's feeds as they gain files"
    )
    stream.add_argument(
        "job", choices=LIVE_JOBS, metavar="job", help=", ".join(LIVE_JOBS)
    )
    stream.add_argument("data_dir", help="folder with the warehouse's Parquet tables")
    stream.add_argument("output", help="folder for the job's table and checkpoint")
    mode_group = stream.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--interval", default="1 minute", help="default: %(default)s"
    )
    mode_group.add_argument("--once", action="store_true", help="catch up and stop")
    mode_group.add_argument(
        "--show", action="store_true", help="only print some of the stored rows"
    )
    stream.add_argument(
        "--renew-seconds",
        type=float,
        default=RESTART_INTERVAL_SECONDS,
        help="how often a running job rereads the registry; default: %(default)s",
    )
    stream.set_defaults(command=_run_stream_command)

    commands.add_parser("list", help="name and describe all jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def _add_plan_arguments(parser: argparse.ArgumentParser, plan: Plan) -> None:
    parser.add_argument("data_dir", help="folder with the warehouse's Parquet tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    for parameter in _get_plan_parameters(plan):
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=f"default: {parameter.default or 'a new scratch folder'}",
            **_PARAMETER_FORMATS.get(parameter.annotation, {}),
        )
    parser.set_defaults(command=_run_plan_command, plan=plan)


def _get_plan_parameters(plan: Plan) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding ``spark`` and ``data_dir``."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _get_plan_summary(plan: Plan) -> str:
    return inspect.getdoc(plan).splitlines()[0].replace("``", "")


@contextmanager
def _spark_session(settings: Mapping[str, object]) -> Iterator[SparkSession]:
    """Yield a SparkSession for one command, stopping it on exit unless it was already active."""
    was_active = SparkSession.getActiveSession() is not None
    spark = (
        SparkSession.builder.appName("curbwatch")
        .config(map=dict(settings))
        .getOrCreate()
    )
    with nullcontext() if was_active else spark, discarding_intermediates(spark):
        yield spark


def _run_batch_command(options: argparse.Namespace) -> None:
    try:
        config = BatchConfig.from_toml(options.config)
    except (OSError, ValueError) as error:
        raise SystemExit(f"curbwatch: {error}") from None
    with _spark_session(config.spark) as spark:
        for name, dataset in run_batch(spark, config).items():
            print(f"{name}: {dataset.path} ({', '.join(dataset.formats)})")


def _run_plan_command(options: argparse.Namespace) -> None:
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_plan_parameters(options.plan)
    }
    with _spark_session({}) as spark:
        result = options.plan(spark, options.data_dir, **kwargs)
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(truncate=40)


def _run_stream_command(options: argparse.Namespace) -> None:
    with _spark_session({}) as spark:
        warehouse = Warehouse(spark, options.data_dir)
        create_job = partial(
            live_job, LIVE_JOBS[options.job], warehouse, options.output
        )
        if options.once:
            create_job().catch_up()
        elif options.show:
            create_job().read().show(truncate=40)
        else:
            run_with_periodic_restart(
                create_job, options.interval, options.renew_seconds
            )


def _run_list_command(_: argparse.Namespace) -> None:
    for name, plan in all_plans().items():
        print(f"{name:30} {_get_plan_summary(plan)}")
