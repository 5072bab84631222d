"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from affinity.plans import (
    experiments,
    graphs,
    increments,
    preparation,
    recommending,
    tuning,
)
from affinity.session import build_session
from affinity.streaming import jobs as streaming

JOBS: Sequence[Callable[..., DataFrame]] = (
    preparation.audit_raw_files,
    preparation.load_ratings,
    preparation.load_reviews,
    preparation.load_all_fields,
    preparation.filter_core,
    preparation.filter_tuned_core,
    preparation.encode_ratings,
    preparation.split_ratings,
    graphs.build_graph,
    graphs.build_fold_graphs,
    graphs.rank_for_user,
    graphs.rank_to_accuracy,
    recommending.recommend_by_pagerank,
    recommending.store_pagerank_scores,
    recommending.evaluate_pagerank,
    recommending.recommend_hybrid,
    recommending.recommend_by_embeddings,
    recommending.export_unseen,
    recommending.evaluate_scores,
    tuning.trace_pagerank,
    tuning.tune_pagerank,
    tuning.tune_blend,
    tuning.tune_embeddings,
    tuning.compare_recommenders,
    experiments.prepare,
    experiments.prepare_graph,
    experiments.rank_vertices,
    experiments.rank_products,
    experiments.hybrid_experiment,
    experiments.embedding_experiment,
    experiments.split_first_experiment,
    increments.extend_dictionary,
    increments.extend_graph,
    streaming.stream_reviews,
    streaming.stream_activity,
    streaming.stream_signals,
    streaming.stream_charts,
    streaming.stream_hits,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    result_df = job(build_session(f"affinity {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = result_df.sparkSession.read.parquet(output_path)
    if show_rows:
        result_df.show(show_rows, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="affinity", description="Graph recommenders for user-item ratings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **_get_argument_options(parameter),
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
        subparser.add_argument("--save", help="a new Parquet folder for the result")
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Derive argparse options from a parameter's type annotation and default value."""
    if parameter.default is parameter.empty:
        options = {"required": True}
    else:
        options = {"default": parameter.default, "help": "default: %(default)s"}

    arg_type, is_optional = parameter.annotation, False
    if isinstance(arg_type, UnionType):
        arg_type, is_optional = (
            next(member for member in get_args(arg_type) if member is not NoneType),
            True,
        )

    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if get_origin(arg_type) is Literal:
        return options | {"choices": get_args(arg_type)}
    if get_origin(arg_type) is Sequence:
        return options | {"nargs": "+", "type": get_args(arg_type)[0]}

    def value_or_none(text: str) -> object:
        return None if text == "none" else arg_type(text)

    return options | {"type": value_or_none if is_optional else arg_type}
