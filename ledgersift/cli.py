"""Train fraud models on payment logs, report on the stored training sets, and score new payments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.grid import KERNELS, RESAMPLING_STRATEGIES, grid_sort_keys
from ledgersift.operators.svm import CLASS_WEIGHTS, GAMMA_RULES
from ledgersift.plans.experiment import run_experiments
from ledgersift.plans.ingestion import PaymentLog
from ledgersift.plans.reports import RESULT_COLUMNS, class_distribution_report
from ledgersift.plans.scoring import store_scores
from ledgersift.plans.settings import Settings
from ledgersift.plans.workspace import Workspace
from ledgersift.session import start_session
from ledgersift.sources.tables import SCHEMAS

MAX_DISPLAY_ROWS = 100
DISPLAY_DECIMALS = 4


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its summary."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgersift").setLevel(logging.INFO)
    workspace = Workspace(start_session(), options.workspace)
    summary = options.command(workspace, options)
    shortened = {
        name: F.round(name, DISPLAY_DECIMALS)
        for name, kind in summary.dtypes
        if kind == "double"
    }
    summary.withColumns(shortened).show(MAX_DISPLAY_ROWS, truncate=False)


def ingest(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Add CSV exports to the workspace's payment log, setting bad lines aside."""
    workspace.log.ingest_files(options.csv)
    return workspace.log.file_summary().orderBy("file_name")


def train(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Train, evaluate and publish every configuration, reusing what the workspace already holds."""
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    results = run_experiments(
        _read_payments(workspace, workspace.log, options), workspace, settings
    )
    return results.select(*RESULT_COLUMNS).orderBy(F.desc("f1"), *grid_sort_keys())


def report(workspace: Workspace, _: argparse.Namespace) -> DataFrame:
    """Show the class balance of each stored training set, and warn of the missing ones."""
    return class_distribution_report(workspace.sets.read())


def score(workspace: Workspace, options: argparse.Namespace) -> DataFrame:
    """Score payments with a published model and store the scores."""
    bundle = workspace.bundles.load(
        options.model or workspace.bundles.tables().best_name()
    )
    payments = _read_payments(
        workspace, PaymentLog(workspace.spark, f"{options.output}/log"), options
    )
    keys = ["txn_id"] if options.parquet else ["txn_id", "file_name", "line_no"]
    scores = store_scores(payments, bundle, keys, f"{options.output}/scores")
    return scores.groupBy("model_name").agg(
        F.count("*").alias("payments"), F.sum("prediction").alias("alerts")
    )


def _read_payments(
    workspace: Workspace, log: PaymentLog, options: argparse.Namespace
) -> DataFrame:
    if options.parquet:
        return workspace.spark.read.schema(SCHEMAS["payments"]).parquet(options.parquet)
    if options.csv:
        log.ingest_files(options.csv)
    return log.payments()


def _gamma(text: str) -> str | float:
    return text if text in GAMMA_RULES else float(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgersift", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for command in (ingest, train, report, score):
        commands[command] = choices.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        commands[command].add_argument(
            "workspace", help="the folder of stored payments, sets and models"
        )
        commands[command].set_defaults(command=command)

    csv_help = "a headed CSV file of payments, or a folder of them"
    commands[ingest].add_argument("--csv", required=True, help=csv_help)
    for command in (train, score):
        source = commands[command].add_mutually_exclusive_group(
            required=command is score
        )
        source.add_argument("--csv", help=csv_help)
        source.add_argument("--parquet", help="a typed table of payments")
    commands[score].add_argument(
        "--output", required=True, help="the folder for scores and rejected lines"
    )
    commands[score].add_argument(
        "--model", help="a model such as smote_rbf (default: the best recorded F1)"
    )

    def setting(name: str, text: str, **how: object) -> None:
        flag = f"--{name.replace('_', '-')}"
        default = getattr(Settings, name)
        commands[train].add_argument(
            flag, default=default, help=f"{text} (default: {default})", **how
        )

    setting(
        "strategies",
        "how to rebalance the classes",
        nargs="+",
        choices=RESAMPLING_STRATEGIES,
    )
    setting("kernels", "the kernels to fit", nargs="+", choices=KERNELS)
    setting("c", "the cost of margin errors", type=float)
    setting("gamma", "the kernel coefficient: scale, auto or a number", type=_gamma)
    setting("degree", "the degree of the polynomial kernel", type=int)
    setting(
        "class_weight",
        "whether both classes or all rows count equally",
        choices=CLASS_WEIGHTS,
    )
    setting(
        "calibrate",
        "fit probabilities as well as labels",
        action=argparse.BooleanOptionalAction,
    )
    setting(
        "sample_size", "use a sample of this many payments instead of all", type=int
    )
    setting("test_share", "the share of payments held out for testing", type=float)
    setting("neighbors", "the neighbours that SMOTE interpolates towards", type=int)
    setting(
        "landmarks",
        "more give a closer kernel approximation at a higher cost",
        type=int,
    )
    setting("folds", "the folds for calibrating probabilities", type=int)
    setting(
        "rehearsal_rows",
        "start each fit from the optimum of a sample of this size, to save scans",
        type=int,
    )
    setting(
        "margin_limit",
        "calibrate on margins held within this limit, to tame outliers",
        type=float,
    )
    setting(
        "parallel_sets",
        "the training sets that are cached and fitted at a time",
        type=int,
    )
    setting("seed", "the seed of every random choice", type=int)
    return parser
