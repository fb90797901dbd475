"""The command line: ``python -m segue <command>``. Each command prints a preview of its result."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segue.operators.events import to_interactions
from segue.operators.profile import profile_aggregates, profile_by_scope
from segue.operators.quality import EXPANDED
from segue.operators.run_history import flatten_runs
from segue.plans.batch_run import run_batch
from segue.plans.datasets import build_datasets, read_events
from segue.plans.experiments import flatten_report, run_suite, run_sweep, run_tracked
from segue.plans.file_loading import load_folder, validate_folder
from segue.plans.ledger import RunLedger
from segue.plans.matrix_export import write_matrix_sheets
from segue.plans.model_store import ModelStore
from segue.plans.promotion import ModelService
from segue.plans.publishing import serve_requests, write_recommendations
from segue.queries.catalog import get_all_queries
from segue.recommend.model import fit_model
from segue.schema import RATE_COLUMNS
from segue.session import build_session
from segue.settings import DEFAULTS, Settings
from segue.sources.exports import write_parquet

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

_POSITIONAL_ARG_HELP = {
    "folder": "folder of CSV files, each with its own header",
    "events": "play events: a Parquet table, or CSV if the path ends in .csv",
    "configs": "Parquet table of config_id, n_neighbors, k, norm and score_policy",
    "requests": "Parquet table of request_id, user_id, k and requested_at",
    "model": "folder of a saved model",
    "name": "a function in segue.queries, such as taste_clusters",
    "data_dir": "folder of input tables",
    "output": "folder below which the results are written",
}


def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give each CSV file in a folder a verdict."""
    return validate_folder(spark, args.folder, args.strict).drop("file_id", "header")


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the new, valid CSV files of a folder into an event table."""
    return load_folder(spark, args.folder, args.output).daily_report()


def datasets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the events as CSV, without and with synthetic listeners."""
    events = read_events(spark, args.events)
    return profile_by_scope(
        build_datasets(events, args.output, args.synthetic_users)[EXPANDED]
    )


def fit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a model and save it as a new version."""
    store = ModelStore(spark, args.model)
    store.save(
        fit_model(
            to_interactions(read_events(spark, args.events)), _settings_from_args(args)
        )
    )
    return store.load().neighbors


def recommend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a list for every known user."""
    return write_recommendations(
        read_events(spark, args.events), args.output, _settings_from_args(args)
    )


def serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a table of requests from a saved model."""
    model = ModelStore(spark, args.model).load()
    return serve_requests(model, spark.read.parquet(args.requests), args.output)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate, profile, fit and evaluate, and export the evidence."""
    events = read_events(spark, args.events)
    return run_batch(
        events, args.output, _settings_from_args(args), args.strict
    ).summary


def track(spark: SparkSession, args: Arguments) -> DataFrame:
    """Do one run and record it, with its model, in the ledger."""
    ledger = RunLedger(spark, f"{args.output}/ledger")
    events = read_events(spark, args.events)
    run_id = run_tracked(
        events, f"{args.output}/runs", ledger, _settings_from_args(args)
    )
    recorded = flatten_runs(ledger.runs().filter(F.col("run_id") == run_id))
    return recorded.select("run_id", "run_name", *RATE_COLUMNS)


def suite(spark: SparkSession, args: Arguments) -> DataFrame:
    """Do the baseline run and the three standard tracked runs."""
    return flatten_report(run_suite(read_events(spark, args.events), args.output))


def sweep(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate a table of configurations."""
    return run_sweep(
        read_events(spark, args.events), spark.read.parquet(args.configs), args.output
    )


def promote(spark: SparkSession, args: Arguments) -> DataFrame:
    """Put the best configuration for each list length into service, if it beats popularity."""
    service = ModelService(spark, args.output)
    return service.promote(
        read_events(spark, args.events), spark.read.parquet(args.configs)
    )


def matrix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the zero-filled user-by-song matrix as sheets."""
    interactions = to_interactions(read_events(spark, args.events))
    write_matrix_sheets(interactions, args.output)
    return interactions.agg(*profile_aggregates())


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the result of a ready-made query as Parquet."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    return write_parquet(result, f"{args.output}/{args.name}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="segue", description="Item-to-item recommendation."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *names: str, settings: bool = False, strict: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        for name in names:
            choices = get_all_queries() if name == "name" else None
            options.add_argument(
                name, metavar=name, choices=choices, help=_POSITIONAL_ARG_HELP[name]
            )
        if strict:
            options.add_argument(
                "--strict", action="store_true", help="fail on any invalid input"
            )
        if settings:
            for name, default in asdict(DEFAULTS).items():
                flag = f"--{name.replace('_', '-')}"
                options.add_argument(flag, type=type(default), default=default)
        return options

    add(validate, "folder", strict=True)
    add(load, "folder", "output")
    add(datasets, "events", "output").add_argument(
        "--synthetic-users", type=int, default=10
    )
    add(fit, "events", "model", settings=True)
    add(recommend, "events", "output", settings=True)
    add(serve, "model", "requests", "output")
    add(run, "events", "output", settings=True, strict=True)
    add(track, "events", "output", settings=True)
    add(suite, "events", "output")
    add(sweep, "events", "configs", "output")
    add(promote, "events", "configs", "output")
    add(matrix, "events", "output")
    add(query, "name", "data_dir", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result = args.command(build_session(args.master), args)
    except (ValueError, FileNotFoundError, AnalysisException) as problem:
        parser.exit(1, f"segue: {problem}\n")
    result.show(truncate=False, vertical=len(result.columns) > 10)


def _settings_from_args(args: Arguments) -> Settings:
    return Settings(args.n_neighbors, args.k, args.norm, args.score_policy)
