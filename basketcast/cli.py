"""Predict next baskets, run individual batch jobs, and update tables from streams."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from basketcast.operators.features.table import FeatureOptions
from basketcast.operators.model.boosting import BoostingSettings
from basketcast.plans import (
    baskets,
    evaluation,
    feature_steps,
    features,
    history,
    ingestion,
    insights,
    layouts,
    modelling,
    recurring,
)
from basketcast.plans.prediction import predict_next_baskets
from basketcast.plans.serving import Predictor
from basketcast.session import build_session
from basketcast.sources.csv_files import write_submission
from basketcast.sources.tables import open_tables, store_table
from basketcast.streaming.baskets import BasketPredictionStream, OptimalBasketStream
from basketcast.streaming.history import OrderHistoryStream
from basketcast.streaming.job import read_stream
from basketcast.streaming.statistics import (
    ProductStatsStream,
    UserOrderStatsStream,
    UserProductStatsStream,
)

_JOB_MODULES = (
    ingestion,
    history,
    features,
    feature_steps,
    layouts,
    modelling,
    recurring,
    baskets,
    evaluation,
    insights,
)

_STREAMS = {
    "order_history": OrderHistoryStream,
    "user_order_stats": UserOrderStatsStream,
    "user_product_stats": UserProductStatsStream,
    "product_stats": ProductStatsStream,
    "optimal_baskets": OptimalBasketStream,
    "predict_baskets": BasketPredictionStream,
}


def list_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in list_jobs().items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.handler(build_session(args.master), args)


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _dataclass_from_args(BoostingSettings, args)
    options = _dataclass_from_args(FeatureOptions, args)
    output_dir = args.output_dir
    baskets_df = predict_next_baskets(
        spark, args.csv_dir, output_dir, settings, options, args.resume
    )
    path = (
        write_submission(baskets_df, output_dir)
        if args.single_file
        else f"{output_dir}/baskets.csv"
    )
    print(f"Baskets are in {path}")


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _dataclass_from_args(BoostingSettings, args)
    options = _dataclass_from_args(FeatureOptions, args)
    Predictor.prepare(
        spark, open_tables(spark, args.data_dir), args.output_dir, settings, options
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = list_jobs()[args.job]
    cli_options = {"output_dir", "model_dir", "delivery_id", "locale"}
    job_options = cli_options & inspect.signature(job).parameters.keys()
    result_df = job(
        spark, args.data_dir, **{key: getattr(args, key) for key in job_options}
    )
    store_table(result_df, f"{args.output_dir}/results", args.job).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_cls = _STREAMS[args.name]
    static_inputs = []
    if stream_cls is BasketPredictionStream:
        static_inputs = [
            Predictor.load(spark, _require_flag(args.predictor_dir, "--predictor-dir"))
        ]
    elif stream_cls in (UserProductStatsStream, ProductStatsStream):
        static_inputs = [
            open_tables(spark, _require_flag(args.data_dir, "--data-dir")).order_headers
        ]
    streams = [
        read_stream(spark, f"{args.landing_dir}/{name}", name)
        for name in stream_cls.sources
    ]
    job = stream_cls(spark, args.output_dir, *static_inputs)
    job.start(*streams, interval=args.interval).awaitTermination()


def _require_flag(value: str | None, flag: str) -> str:
    if value is None:
        raise SystemExit(f"This stream needs {flag}")
    return value


def _add_model_flags(parser: argparse.ArgumentParser) -> None:
    for field in (*fields(BoostingSettings), *fields(FeatureOptions)):
        flag = "--" + field.name.replace("_", "-")
        if field.default is False:
            parser.add_argument(flag, action="store_true")
        else:
            arg_type = type(field.default)
            parser.add_argument(
                flag, type=arg_type, default=field.default, help="default %(default)s"
            )


def _dataclass_from_args(config_cls: type, args: argparse.Namespace):
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketcast", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)

    predict = commands.add_parser(
        "predict", help="from six CSV inputs to a CSV of baskets"
    )
    predict.add_argument("csv_dir")
    predict.add_argument("output_dir")
    predict.add_argument(
        "--resume", action="store_true", help="keep the finished stages"
    )
    predict.add_argument(
        "--single-file", action="store_true", help="also write one submit.csv"
    )
    _add_model_flags(predict)
    predict.set_defaults(handler=_predict)

    commands.add_parser("jobs", help="list the jobs that 'run' knows")

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument("job", choices=list_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "output_dir", help="the result goes to results/<job>.parquet in here"
    )
    run.add_argument("--model-dir", help="a saved model, for the jobs that can use one")
    run.add_argument(
        "--delivery-id", help="names a delivery to merge; by default its content does"
    )
    run.add_argument(
        "--locale", default="en", help="the language by which labels are sorted"
    )
    run.set_defaults(handler=_run)

    prepare = commands.add_parser(
        "prepare", help="store features and a model for streaming"
    )
    prepare.add_argument("data_dir")
    prepare.add_argument("output_dir")
    _add_model_flags(prepare)
    prepare.set_defaults(handler=_prepare)

    stream = commands.add_parser("stream", help="keep a table current as files arrive")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "landing_dir", help="holds one folder of Parquet files per streamed table"
    )
    stream.add_argument("output_dir")
    stream.add_argument(
        "--data-dir", help="the tables at rest, for the streams of order lines"
    )
    stream.add_argument(
        "--predictor-dir", help="the output of 'prepare', for predict_baskets"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default, catch up and stop"
    )
    stream.set_defaults(handler=_stream)
    return parser
