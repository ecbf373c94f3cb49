"""Command-line interface: ``python -m curbwatch.llm JOB CORPUS [--save PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from curbwatch.llm import queries
from curbwatch.workspace import discarding_intermediates

JOBS = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.packing_layout,
    queries.training_sequences,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    spark = SparkSession.builder.appName("curbwatch").getOrCreate()
    with discarding_intermediates(spark):
        result = job(spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbwatch.llm", description="Training data on Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        command = commands.add_parser(job.__name__, help=summary, description=summary)
        command.add_argument("data_dir", help="folder with the corpus's Parquet tables")
        command.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = int if param.annotation is int else str
            command.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )
        command.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
