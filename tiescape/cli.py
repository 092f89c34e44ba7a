"""Turn edge lists into a labelled map of their network."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tiescape.operators.denoise import EmptyGraphError
from tiescape.plans.draw import render_map
from tiescape.plans.extend import extend
from tiescape.plans.intake import add_newcomers
from tiescape.plans.options import (
    DrawOptions,
    IntakeOptions,
    ReduceOptions,
    StyleOptions,
    TrainOptions,
)
from tiescape.plans.reduce import reduce
from tiescape.plans.refresh import refresh_map
from tiescape.plans.restyle import restyle
from tiescape.plans.train import retrain, train
from tiescape.plans.whole_map import build_map
from tiescape.queries.catalogue import get_analyses
from tiescape.session import build_session
from tiescape.sources.edge_lists import stream_edge_lines
from tiescape.sources.map_folder import resolve_current_map
from tiescape.sources.tables import SCHEMAS, stream_interactions
from tiescape.streaming import ties, weights

# Targets of the `follow` command: name -> (stream reader, streaming job builder).
_STREAMS = {
    "edge-weights": (stream_edge_lines, weights.follow_edge_weights),
    "degrees": (stream_edge_lines, ties.follow_degrees),
    "daily-weights": (stream_interactions, weights.follow_daily_weights),
    "strong-ties": (stream_interactions, ties.follow_strong_ties),
    "components": (stream_interactions, ties.follow_components),
}


def _run_map_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    folder = resolve_current_map(spark, arguments.folder)
    inputs = [arguments.file] if "file" in arguments else []
    draw_options = arguments.options.pop(DrawOptions, None)
    arguments.job(*inputs, folder, *arguments.options.values())
    if draw_options:
        render_map(folder, draw_options)


def _run_interactions_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    interactions = spark.read.schema(SCHEMAS["interactions"]).parquet(
        arguments.interactions
    )
    draw_options = arguments.options.pop(DrawOptions)
    arguments.job(interactions, arguments.folder, *arguments.options.values())
    render_map(resolve_current_map(spark, arguments.folder), draw_options)


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> None:
    read_stream, build_job = _STREAMS[arguments.what]
    job = build_job(
        read_stream(spark, arguments.inbox, arguments.files_per_batch), arguments.folder
    )
    if arguments.every:
        job.start(arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up().show()


def _run_analysis(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result = get_analyses()[arguments.name](spark, arguments.tables)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show()


def _add_map_job_parser(
    commands, name: str, description: str, job: Callable, *option_types: type
):
    parser = commands.add_parser(name, help=description, description=description)
    parser.set_defaults(run=_run_map_job, job=job, kinds=option_types)
    parser.add_argument("folder", help="the folder that holds all files of the map")
    for option in {
        option.name: option for cls in option_types for option in fields(cls)
    }.values():
        flag = f"--{option.name.replace('_', '-')}"
        help_text = option.metadata["meaning"]
        if option.type is bool:
            parser.add_argument(flag, action="store_true", help=help_text)
        else:
            help_text += " (default: %(default)s)"
            parser.add_argument(
                flag, type=option.type, default=option.default, help=help_text
            )
    return parser


def _add_map_job_parsers(commands) -> None:
    train_parser = _add_map_job_parser(
        commands, "train", "denoise, cluster and embed", train, TrainOptions
    )
    _add_map_job_parser(
        commands,
        "retrain",
        "cut and embed the saved graph again",
        retrain,
        TrainOptions,
    )
    _add_map_job_parser(
        commands, "reduce", "lay out the embeddings", reduce, ReduceOptions, DrawOptions
    )
    _add_map_job_parser(
        commands,
        "restyle",
        "apply labels and a look",
        restyle,
        StyleOptions,
        DrawOptions,
    )
    option_types = TrainOptions, ReduceOptions, StyleOptions, DrawOptions
    map_parser = _add_map_job_parser(
        commands, "map", "train, reduce and restyle as needed", build_map, *option_types
    )
    _add_map_job_parser(
        commands,
        "extend",
        "place new nodes on a map",
        extend,
        StyleOptions,
        DrawOptions,
    )
    refresh_parser = _add_map_job_parser(
        commands,
        "refresh",
        "train anew and keep the labels",
        refresh_map,
        *option_types,
    )
    option_types = IntakeOptions, StyleOptions, DrawOptions
    intake_parser = _add_map_job_parser(
        commands, "intake", "add new names by their ties", add_newcomers, *option_types
    )
    for parser in (refresh_parser, intake_parser):
        parser.set_defaults(run=_run_interactions_job)
        parser.add_argument(
            "--interactions", required=True, help="Parquet files of interactions"
        )
    for parser in (train_parser, map_parser):
        parser.add_argument(
            "--file", required=True, help="edge-list text file, folder or glob"
        )


def _add_follow_parser(commands) -> None:
    parser = commands.add_parser(
        "follow", help="keep a table current while files arrive"
    )
    parser.set_defaults(run=_follow)
    parser.add_argument("what", choices=_STREAMS)
    parser.add_argument(
        "inbox", help="arriving edge lists or Parquet files of interactions"
    )
    parser.add_argument(
        "folder", help="where the table and the stream's state are kept"
    )
    parser.add_argument("--files-per-batch", type=int, default=1000)
    parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )


def _add_analysis_parsers(commands) -> None:
    parser = commands.add_parser("analyse", help="run a ready-made analysis")
    parser.set_defaults(run=_run_analysis)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, analysis in get_analyses().items():
        subparser = subparsers.add_parser(
            name, help=analysis.__doc__, description=analysis.__doc__
        )
        subparser.add_argument("tables", help="the folder of Parquet tables")
        subparser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tiescape", description=__doc__)
    parser.set_defaults(kinds=())
    commands = parser.add_subparsers(required=True)
    for add_parsers in (
        _add_map_job_parsers,
        _add_follow_parser,
        _add_analysis_parsers,
    ):
        add_parsers(commands)
    arguments = parser.parse_args(argv)
    try:
        arguments.options = {
            cls: cls(
                **{
                    option.name: getattr(arguments, option.name)
                    for option in fields(cls)
                }
            )
            for cls in arguments.kinds
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiescape").setLevel(logging.INFO)
    try:
        arguments.run(build_session(), arguments)
    except EmptyGraphError as error:
        parser.exit(1, f"{error}\n")
