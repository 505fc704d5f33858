"""Command-line interface with one subcommand per job, each taking a data directory and an output directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.errors import TillwatchError
from tillwatch.models.learners import DEEP_FIT_ROWS
from tillwatch.models.registry import STAGES, ModelRegistry
from tillwatch.models.search import auc_trials, recall_trials
from tillwatch.models.serving import PROBABILITY, predict_payments
from tillwatch.operators.quality import validate_labels
from tillwatch.operators.selection import deduplicate_by_key
from tillwatch.plans import monitoring, rebalancing, records, scoring
from tillwatch.plans.baseline_models import compare_baselines
from tillwatch.plans.custom_features import train_score_and_monitor
from tillwatch.plans.evaluation import compare_versions, evaluate
from tillwatch.plans.experiments import UNTUNED_TREES, run_experiments, tune_trees
from tillwatch.plans.exploration import explore, validate
from tillwatch.plans.ingest import ingest_exports
from tillwatch.plans.preprocessing import preprocess
from tillwatch.plans.promotion import promote_and_score
from tillwatch.plans.training import train
from tillwatch.plans.tuning import tune_for_recall
from tillwatch.queries import find_queries
from tillwatch.runtime import build_session
from tillwatch.schema import ID_COL, LABEL_COL
from tillwatch.sources.files import read_lines, read_payments, write_payments
from tillwatch.sources.synthetic import generate_synthetic_payments
from tillwatch.sources.workspace import Workspace
from tillwatch.streaming.monitors import watch_features, watch_predictions
from tillwatch.streaming.runner import TriggerConfig
from tillwatch.streaming.scoring import serve_forms, serve_requests
from tillwatch.streaming.upserts import merge_live_payments, merge_run_records

log = logging.getLogger("tillwatch")

Options = argparse.Namespace
Job = Callable[[Workspace, Options], DataFrame]

STREAMS = {
    "requests": serve_requests,
    "forms": serve_forms,
    "training-table": merge_live_payments,
    "run-log": merge_run_records,
    "feature-drift": watch_features,
    "predictions": watch_predictions,
}

_OPTIONS = {
    "--payments": {
        "help": "CSV, Parquet or an output table to use instead of the data folder's table"
    },
    "--exports": {
        "help": "a CSV file or a folder of them to use instead of the table csv_lines"
    },
    "--trigger": {
        "default": records.MANUAL,
        "help": "what started the run, for the record",
    },
    "--dataset": {
        "default": "production",
        "help": "the name under which the results are filed",
    },
    "--version": {
        "type": int,
        "help": "a registered version (default: the serving one)",
    },
    "--model": {
        "action": "append",
        "default": [],
        "help": "a saved model to try; may be repeated",
    },
    "--rows": {"type": int, "default": 10_000, "help": "how many payments to generate"},
    "--interval": {
        "help": 'keep running, with a batch every, say, "1 minute" (default: catch up and stop)'
    },
    "--feature": {
        "action": "append",
        "help": "a numeric column to learn from; may be repeated (default: all)",
    },
    "--family": {
        "action": "append",
        "choices": list(UNTUNED_TREES),
        "help": "may be repeated (default: both)",
    },
    "--fit-rows": {
        "type": int,
        "default": DEEP_FIT_ROWS,
        "help": "the most rows that one tree trial is fitted on",
    },
    "method": {"choices": list(rebalancing.METHODS)},
    "stream": {"choices": list(STREAMS)},
    "name": {
        "choices": sorted(find_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "table": {"help": "the table's path within the output folder"},
    "number": {"type": int, "help": "the version to move"},
    "stage": {"choices": STAGES},
}

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return register


def _load_history(workspace: Workspace, options: Options) -> DataFrame:
    return (
        read_payments(workspace.spark, options.payments)
        if options.payments
        else workspace.history()
    )


def _load_live(workspace: Workspace, options: Options) -> DataFrame:
    if options.payments:
        return deduplicate_by_key(
            read_payments(workspace.spark, options.payments), ID_COL
        )
    return workspace.live()


def _load_exports(workspace: Workspace, options: Options) -> DataFrame:
    return (
        read_lines(workspace.spark, options.exports)
        if options.exports
        else workspace.read("csv_lines")
    )


@_command("generate", "--rows")
def _generate(workspace: Workspace, options: Options) -> DataFrame:
    """Write synthetic payments as CSV to <output>/synthetic and validate them."""
    output_path = workspace.location("synthetic")
    write_payments(
        generate_synthetic_payments(workspace.spark, options.rows), output_path
    )
    return validate_labels(read_payments(workspace.spark, output_path), options.rows)


@_command("ingest", "--exports")
def _ingest(workspace: Workspace, options: Options) -> DataFrame:
    """Load raw CSV exports into a typed table and quarantine malformed lines."""
    return (
        ingest_exports(workspace, _load_exports(workspace, options))
        .groupBy("status")
        .count()
    )


@_command("explore", "--payments")
def _explore(workspace: Workspace, options: Options) -> DataFrame:
    """Summarise dataset size, class imbalance, data quality and the most predictive features."""
    return explore(_load_history(workspace, options))


@_command("validate", "--payments")
def _validate(workspace: Workspace, options: Options) -> DataFrame:
    """Check whether the payments are suitable for training."""
    return validate(workspace, _load_history(workspace, options))


@_command("preprocess", "--payments")
def _preprocess(workspace: Workspace, options: Options) -> DataFrame:
    """Write a scaled, rebalanced training set and a scaled test set."""
    return preprocess(workspace, _load_history(workspace, options))


@_command("rebalance", "method", "--payments")
def _rebalance(workspace: Workspace, options: Options) -> DataFrame:
    """Rebalance the training set with the given method and write it to <output>/training_sets/<method>."""
    rebalancing.rebalance(workspace, _load_history(workspace, options), options.method)
    return (
        rebalancing.training_set(workspace, options.method)
        .read()
        .groupBy(LABEL_COL, "is_synthetic")
        .count()
    )


@_command("baselines", "--payments")
def _baselines(workspace: Workspace, options: Options) -> DataFrame:
    """Compare class-weighted logistic regression with a class-weighted random forest."""
    return compare_baselines(workspace, _load_history(workspace, options))


@_command("experiments", "--payments", "--fit-rows")
def _experiments(workspace: Workspace, options: Options) -> DataFrame:
    """Select a rebalancing method, model family, hyperparameters and decision threshold."""
    sample_trials = partial(auc_trials, max_rows=options.fit_rows)
    return run_experiments(
        workspace, _load_history(workspace, options), draw_trials=sample_trials
    ).filter("chosen")


@_command("tune-trees", "--payments", "--family", "--fit-rows")
def _tune_trees(workspace: Workspace, options: Options) -> DataFrame:
    """Tune random forest and gradient-boosted tree hyperparameters for ROC AUC."""
    families = {name: UNTUNED_TREES[name] for name in options.family or UNTUNED_TREES}
    trials_table = workspace.table("tree_trials")
    trials_table.replace(
        tune_trees(
            _load_history(workspace, options),
            families,
            partial(auc_trials, max_rows=options.fit_rows),
        )
    )
    return trials_table.read().filter("is_best")


@_command("custom-features", "--payments", "--feature")
def _custom_features(workspace: Workspace, options: Options) -> DataFrame:
    """Train on the selected feature columns, then score and monitor the production payments."""
    return train_score_and_monitor(
        workspace, _load_history(workspace, options), workspace.live(), options.feature
    )


@_command("tune", "--payments", "--fit-rows")
def _tune(workspace: Workspace, options: Options) -> DataFrame:
    """Tune random forest hyperparameters and the decision threshold for fraud recall."""
    return tune_for_recall(
        workspace,
        _load_history(workspace, options),
        recall_trials(max_rows=options.fit_rows),
    )


@_command("train", "--payments", "--trigger", "--fit-rows")
def _train(workspace: Workspace, options: Options) -> DataFrame:
    """Tune and evaluate a model, register it if it passes the quality gates, and save a new baseline."""
    return train(
        workspace,
        _load_history(workspace, options),
        options.trigger,
        recall_trials(max_rows=options.fit_rows),
    )


@_command("snapshot", "--payments", "--trigger")
def _snapshot(workspace: Workspace, options: Options) -> DataFrame:
    """Save the payments' statistics as the new baseline."""
    return records.save_snapshot(
        workspace, _load_history(workspace, options), options.trigger
    )


@_command("register")
def _register(workspace: Workspace, _: Options) -> DataFrame:
    """Register a staging model version for each logged study that passes the quality gates."""
    return records.register_passing_studies(workspace, workspace.all_run_records())


@_command("sign", "--payments")
def _sign(workspace: Workspace, options: Options) -> DataFrame:
    """Save the model signature and an example for each loadable version."""
    return ModelRegistry(workspace).sign_with_example(_load_history(workspace, options))


@_command("promote", "--payments")
def _promote(workspace: Workspace, options: Options) -> DataFrame:
    """Promote the latest staging version to production and score payments with it."""
    return promote_and_score(workspace, _load_live(workspace, options))


@_command("set-stage", "number", "stage")
def _set_stage(workspace: Workspace, options: Options) -> DataFrame:
    """Promote, demote or archive a model version."""
    registry = ModelRegistry(workspace)
    registry.set_stage(options.number, options.stage)
    return registry.versions()


@_command("evaluate", "--payments", "--version", "--dataset")
def _evaluate(workspace: Workspace, options: Options) -> DataFrame:
    """Evaluate one model version on labelled payments, producing curves and reports."""
    registry = ModelRegistry(workspace)
    version = (
        registry.serving()
        if options.version is None
        else registry.version(options.version)
    )
    return evaluate(workspace, version, _load_live(workspace, options), options.dataset)


@_command("compare-versions", "--payments")
def _compare_versions(workspace: Workspace, options: Options) -> DataFrame:
    """Evaluate all stored model versions on the same labelled payments."""
    return compare_versions(workspace, _load_live(workspace, options))


@_command("score", "--payments")
def _score(workspace: Workspace, options: Options) -> DataFrame:
    """Score payments with the serving model version."""
    return scoring.score_payments(workspace, _load_live(workspace, options))


@_command("score-requests")
def _score_requests(workspace: Workspace, _: Options) -> DataFrame:
    """Score the backlog of JSON requests."""
    return (
        scoring.score_requests(workspace, workspace.read("score_requests"))
        .groupBy("status")
        .count()
    )


@_command("load-or-retrain", "--payments", "--model")
def _load_or_retrain(workspace: Workspace, options: Options) -> DataFrame:
    """Score payments with the first saved model that loads, falling back to retraining."""
    predictions_df = predict_payments(
        _load_live(workspace, options),
        scoring.load_or_retrain(workspace, options.model),
    )
    scores_table = workspace.table("current_model_scores", ID_COL)
    scores_table.upsert(predictions_df.select(ID_COL, PROBABILITY, "prediction"))
    return scores_table.read()


@_command("monitor", "--payments", "--trigger")
def _monitor(workspace: Workspace, options: Options) -> DataFrame:
    """Run one cycle of data drift and model decay checks."""
    return monitoring.monitor(
        workspace, _load_live(workspace, options), options.trigger
    )


@_command("monitor-daily", "--payments", "--trigger")
def _monitor_daily(workspace: Workspace, options: Options) -> DataFrame:
    """Run one cycle of data drift and model decay checks per day."""
    return monitoring.monitor_daily(
        workspace, _load_live(workspace, options), options.trigger
    )


@_command("monitor-exports", "--exports", "--trigger")
def _monitor_exports(workspace: Workspace, options: Options) -> DataFrame:
    """Run one cycle of schema and drift checks per CSV export."""
    return monitoring.monitor_exports(
        workspace, _load_exports(workspace, options), options.trigger
    )


@_command("retrain", "--payments")
def _retrain(workspace: Workspace, options: Options) -> DataFrame:
    """Run a monitoring cycle and retrain if the serving model's performance has decayed."""
    return monitoring.retrain_on_decay(workspace, _load_live(workspace, options))


@_command("stream", "stream", "--interval")
def _stream(workspace: Workspace, options: Options) -> DataFrame:
    """Run a streaming job, resuming from its checkpoint."""
    return STREAMS[options.stream](workspace, TriggerConfig(options.interval))


@_command("compact", "table")
def _compact(workspace: Workspace, options: Options) -> DataFrame:
    """Compact an output table's incremental writes into one."""
    table = workspace.table(options.table)
    table.compact()
    return table.read()


@_command("query", "name")
def _query(workspace: Workspace, options: Options) -> DataFrame:
    """Run a named query and write its result to <output>/queries/<name>."""
    result_table = workspace.table(f"queries/{options.name}")
    result_table.replace(
        find_queries()[options.name](workspace.spark, workspace.data_dir)
    )
    return result_table.read()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-fraud jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for results and state"
        )
        subparser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="identifies the run; give the same time again to restart it (default: now)",
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    workspace = Workspace(
        build_session(), options.data, options.output, options.run_time
    )
    try:
        options.job(workspace, options).show(truncate=60)
    except TillwatchError as error:
        log.error("%s", error)
        return 1
    return 0
