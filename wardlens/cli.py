"""Command-line interface. Run ``python -m wardlens --help`` for usage."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wardlens.models.saved import SavedModel
from wardlens.plans.extraction import cut_extracts
from wardlens.plans.scoring import score_records
from wardlens.plans.study import run_study
from wardlens.queries.catalog import all_queries
from wardlens.records import KINDS
from wardlens.rules import DEFAULT_SETTINGS, PRESETS
from wardlens.session import get_session
from wardlens.sources.code_lists import read_code_list
from wardlens.sources.exports import load_exports, read_export_lines
from wardlens.sources.extracts import ExtractPaths, load_extracts


def _get_extract_paths(options: argparse.Namespace) -> ExtractPaths:
    code_list_paths = (options.chart_codes, options.lab_codes)
    return ExtractPaths(
        options.chart, options.lab, options.diagnosis, *code_list_paths, options.format
    )


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_export_lines(spark, options.chart, options.lab, options.diagnosis)
    extract_paths = cut_extracts(
        load_exports(lines, options.strict, options.quarantine),
        read_code_list(spark, options.chart_codes, "chart"),
        read_code_list(spark, options.lab_codes, "lab"),
        options.output,
        merge=options.merge,
    )
    for kind, path, _ in extract_paths.by_kind():
        print(f"--{kind} {path}")


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = replace(
        DEFAULT_SETTINGS,
        components=options.components,
        solver=options.solver,
        seed=options.seed,
    )
    result = run_study(
        spark,
        _get_extract_paths(options),
        PRESETS[options.preset],
        settings,
        options.strict,
        options.quarantine,
    )
    if options.model:
        SavedModel(result.model, PRESETS[options.preset]).save(spark, options.model)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    records = load_extracts(
        spark, _get_extract_paths(options), options.strict, options.quarantine
    )
    scores = score_records(records, options.model, options.output)
    print(f"Scored {scores.count()} patients into {options.output}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    if options.files and "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{options.name} writes no files of its own")
    result = (
        query(spark, options.data_dir, output=options.files)
        if options.files
        else query(spark, options.data_dir)
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    for kind in KINDS:
        parser.add_argument(
            f"--{kind}", required=True, help=f"the {kind} file, or a folder of them"
        )
    for kind in ("chart", "lab"):
        parser.add_argument(
            f"--{kind}-codes", required=True, help=f"the allow-list of {kind} items"
        )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at a malformed line instead of setting it aside",
    )
    parser.add_argument(
        "--quarantine",
        help="the folder for malformed lines, instead of a new one that is logged",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Septic shock risk studies on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = [_build_input_parser()]

    extract_parser = subparsers.add_parser(
        "extract",
        parents=parent_parsers,
        help="cut CSV exports down to the study's extracts",
    )
    extract_parser.add_argument(
        "--output", required=True, help="the folder for the extracts"
    )
    extract_parser.add_argument(
        "--merge", action="store_true", help="also merge each extract into one file"
    )
    extract_parser.set_defaults(run=_run_extract)

    study_parser = subparsers.add_parser(
        "study",
        parents=parent_parsers,
        help="fit a model on extracts and print its area under ROC",
    )
    study_parser.add_argument("--preset", choices=PRESETS, default="original")
    study_parser.add_argument(
        "--components", type=int, default=DEFAULT_SETTINGS.components
    )
    study_parser.add_argument(
        "--solver", choices=("optimizer", "descent"), default=DEFAULT_SETTINGS.solver
    )
    study_parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
    study_parser.add_argument("--model", help="a folder in which to save the model")
    study_parser.set_defaults(run=_run_study)

    score_parser = subparsers.add_parser(
        "score",
        parents=parent_parsers,
        help="score the patients of extracts with a saved model",
    )
    score_parser.add_argument("--model", required=True, help="the folder of the model")
    score_parser.add_argument(
        "--output", required=True, help="the folder for the scores"
    )
    score_parser.set_defaults(run=_run_score)

    for subparser in (study_parser, score_parser):
        subparser.add_argument(
            "--format",
            choices=("text", "parquet"),
            help="refuse extracts in the other format",
        )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    query_parser.add_argument(
        "--files",
        help="the folder for the models, stores or rejects that the query writes",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    try:
        options.run(get_session(options.master), options)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        sys.exit(f"wardlens: {type(error).__name__}: {error}")
