"""Command-line interface: ``python -m ebbline train | retrain | predict | explain | ingest | tune | evaluate``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ebbline.errors import DataCheckError, SchemaError
from ebbline.models.classifiers import ChurnModel
from ebbline.models.selection import SEARCH_TRIALS
from ebbline.models.settings import DEFAULT_MODEL, PRODUCTION_MODELS
from ebbline.operators.sampling import SEED
from ebbline.plans.lifecycle import predict, train
from ebbline.plans.promotion import retrain
from ebbline.plans.study import evaluate
from ebbline.plans.tuning import tune
from ebbline.rules import (
    CAMPAIGN_THRESHOLD,
    CUTOFF,
    DEFAULT_RULES,
    ChurnRules,
    parse_day_first,
)
from ebbline.session import build_session
from ebbline.sources.ingestion import FORMATS, Reading, ingest, read_activity
from ebbline.sources.reports import read_report_table, write_report

INPUT_HELP = "a Parquet table, or a file or folder of ';'-separated files"
HEADER_HELP = "read COLUMN from the field that the files call NAME; may be repeated"
RULE_OPTIONS = {
    "inactive_days": "a customer has churned after more silent days than this",
    "rare_customers": "merge category levels of at most this many customers",
    "max_indicators": "refuse more 0/1 columns than this",
    "max_examples": "fit classifiers on at most this many random customers",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (FileNotFoundError, SchemaError, DataCheckError) as error:
        raise SystemExit(f"ebbline {args.command}: {error}") from error


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    kwargs = {
        "rules": _build_churn_rules(args),
        "forward": args.forward,
        "reading": _build_read_options(args),
    }
    train(spark, args.input, args.model, args.state, **kwargs)


def _run_retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    activity = read_activity(spark, args.input, args.state, _build_read_options(args))
    retrain(activity, args.state, args.model, _build_churn_rules(args))


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    kwargs = {"threshold": args.threshold, "as_of": args.as_of, "version": args.version}
    predict(
        spark,
        args.input,
        args.state,
        args.output,
        reading=_build_read_options(args),
        **kwargs,
    )


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    model = ChurnModel.load(spark, args.state, args.version)
    activity = read_activity(spark, args.input, args.output, _build_read_options(args))
    write_report(
        spark, args.output, {"contributions": model.explain(activity, args.as_of)}
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    result = ingest(
        spark, args.input, args.output, Reading(args.format, dict(args.header))
    )
    result.rejected.groupBy("reason").count().show()


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    tune(
        spark,
        args.input,
        args.output,
        args.trials,
        args.seed,
        _build_churn_rules(args),
        _build_read_options(args),
    ).show()


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    evaluate(
        spark,
        args.input,
        args.output,
        rules=_build_churn_rules(args),
        reading=_build_read_options(args),
    )
    read_report_table(spark, args.output, "accuracy").show()


def _build_churn_rules(args: argparse.Namespace) -> ChurnRules:
    return ChurnRules(
        args.cutoff, **{name: getattr(args, name) for name in RULE_OPTIONS}
    )


def _build_read_options(args: argparse.Namespace) -> Reading:
    return Reading(args.format, dict(args.header), args.sample, args.seed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ebbline", description="Customer churn models on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, help_text in [
        ("train", _run_train, "fit a model and put it in service"),
        (
            "retrain",
            _run_retrain,
            "fit a new version, and put it in service if it is better",
        ),
        ("predict", _predict, "flag churners with a saved model"),
        (
            "explain",
            _run_explain,
            "tell how each feature moves each customer's probability",
        ),
        ("ingest", _run_ingest, "load raw files into a typed table"),
        ("tune", _run_tune, "compare families, eliminate features and search settings"),
        ("evaluate", _run_evaluate, "test the tuned models on held-out customers"),
    ]:
        subparsers.add_parser(name, help=help_text).set_defaults(run=handler)

    def add_option(commands: set[str], flag: str, help_text: str, **kwargs) -> None:
        full_help = (
            f"{help_text} (default %(default)s)" if kwargs.get("default") else help_text
        )
        for name in commands:
            subparsers.choices[name].add_argument(flag, help=full_help, **kwargs)

    all_cmds = set(subparsers.choices)
    train_cmds = {"train", "retrain"}
    inference_cmds = {"predict", "explain"}
    fit_cmds = train_cmds | {"tune", "evaluate"}
    add_option(all_cmds, "--input", INPUT_HELP, required=True)
    add_option(
        train_cmds | inference_cmds,
        "--state",
        "the folder of the saved model",
        required=True,
    )
    add_option(
        all_cmds - train_cmds, "--output", "the folder to write to", required=True
    )
    add_option(
        all_cmds, "--format", "by default that of the first data file", choices=FORMATS
    )
    add_option(
        all_cmds,
        "--header",
        HEADER_HELP,
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "NAME"),
    )
    add_option(
        fit_cmds | inference_cmds,
        "--sample",
        "use only this many random rows",
        type=int,
        metavar="ROWS",
    )
    add_option(
        fit_cmds | inference_cmds,
        "--seed",
        "for the row sample and the search",
        type=int,
        default=SEED,
    )
    add_option(
        fit_cmds,
        "--cutoff",
        "where history ends, day first",
        type=parse_day_first,
        default=CUTOFF,
    )
    for name, help_text in RULE_OPTIONS.items():
        add_option(
            fit_cmds,
            f"--{name.replace('_', '-')}",
            help_text,
            type=int,
            default=getattr(DEFAULT_RULES, name),
        )
    add_option(
        train_cmds,
        "--model",
        "the classifier",
        choices=PRODUCTION_MODELS,
        default=DEFAULT_MODEL,
    )
    add_option(
        {"train"},
        "--forward",
        "learn who stays away after the cutoff",
        action="store_true",
    )
    add_option(
        inference_cmds,
        "--version",
        "a saved version other than the one in service",
        type=int,
    )
    add_option(
        inference_cmds,
        "--as-of",
        "the day for age and tenure, day first",
        type=parse_day_first,
    )
    add_option(
        {"predict"},
        "--threshold",
        "flag above this probability",
        type=float,
        default=CAMPAIGN_THRESHOLD,
    )
    add_option({"tune"}, "--trials", "settings to try", type=int, default=SEARCH_TRIALS)
    return parser
