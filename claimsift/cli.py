"""CLI for the prepare, train and score jobs (one option per setting) and the built-in queries."""

import argparse
import dataclasses
import importlib
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from claimsift.plans.datasets import DatasetSettings, write_encoded_splits
from claimsift.plans.scoring import ScoringSettings, run_scoring
from claimsift.plans.training import run_training
from claimsift.plans.training_setup import TrainingSettings
from claimsift.sources.registry import ModelRegistry
from claimsift.sources.tables import create_table


def _add_settings_arguments(
    parser: argparse.ArgumentParser, settings_type: type
) -> None:
    parser.description = settings_type.__doc__
    for field in dataclasses.fields(settings_type):
        option = "--" + field.name.replace("_", "-")
        field_type = (*typing.get_args(field.type), field.type)[0]
        parse = date.fromisoformat if field_type is date else field_type
        if field_type is bool:
            action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=action, default=field.default)
        elif field.default is dataclasses.MISSING:
            parser.add_argument(option, type=parse, required=True)
        else:
            parser.add_argument(
                option, type=parse, default=field.default, help="[%(default)s]"
            )


def _build_settings(args: argparse.Namespace, settings_type: type):
    names = [field.name for field in dataclasses.fields(settings_type)]
    return settings_type(**{name: getattr(args, name) for name in names})


def _resolve_query(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"claimsift.queries.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    write_encoded_splits(spark, _build_settings(args, DatasetSettings), args.folder)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args, TrainingSettings)
    registry = ModelRegistry(spark, args.registry)
    run = run_training(spark, settings, registry, args.folder, args.epoch_budget)
    print(run.model_uri or f"paused after epoch {run.progress.step}")


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    run_scoring(
        spark,
        _build_settings(args, ScoringSettings),
        ModelRegistry(spark, args.registry),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = args.name(spark, args.data_dir)
    if args.output_table:
        create_table(result_df, args.output_table)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimsift")
    subparsers = parser.add_subparsers(dest="command", required=True)

    prepare = subparsers.add_parser("prepare", help="store split and encoded sets")
    prepare.add_argument("--folder", required=True, help="a new folder for the sets")
    prepare.set_defaults(job=_run_prepare)
    _add_settings_arguments(prepare, DatasetSettings)

    train = subparsers.add_parser("train", help="train, test and register a model")
    train.add_argument("--registry", required=True, help="the model registry's folder")
    train.add_argument(
        "--folder", required=True, help="the run's folder; a stopped run goes on"
    )
    train.add_argument(
        "--epoch-budget", type=int, help="pause after this many more epochs"
    )
    train.set_defaults(job=_run_train)
    _add_settings_arguments(train, TrainingSettings)

    score = subparsers.add_parser("score", help="score recent rows and append them")
    score.add_argument("--registry", required=True, help="the model registry's folder")
    score.set_defaults(job=_score)
    _add_settings_arguments(score, ScoringSettings)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", type=_resolve_query, help="for example monitoring.hazard_spikes"
    )
    query.add_argument(
        "--data-dir", required=True, help="the folder of the warranty tables"
    )
    query.add_argument(
        "--output-table", help="a new table; without one, some rows are shown"
    )
    query.set_defaults(job=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    args.job(
        SparkSession.builder.appName(f"claimsift {args.command}").getOrCreate(), args
    )
