"""Derive command-line options from a job function's parameters.

Jobs use the same parameter names for sources, sinks and folders, so each is declared once here.
Any other parameter whose default is a flag, number, string, datetime or timedelta becomes an option
of the same name.
"""

import inspect
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from scorewire.records.pairs import PAIR_ID_COLUMNS, JoinSpread
from scorewire.sources.archive import CUSTOMER_EXPORT
from scorewire.sources.folders import read_lines_stream, read_server_lines_stream
from scorewire.sources.topics import KafkaTopic, Topic, TopicFolder
from scorewire.streaming.joins import LIVE_SALTING
from scorewire.streaming.run import RunOptions
from scorewire.streaming.sinks import (
    ConsoleSink,
    FolderSink,
    KafkaSink,
    Sink,
    TableSink,
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def span(text: str) -> timedelta:
    """Parse a duration such as 90s, 30m, 24h or 7d."""
    match = re.fullmatch(r"([0-9]+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is not a span such as 90s, 30m, 24h or 7d")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_positive_int(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is not positive")
    return int(text)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return key, value


def _add_kafka_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("Kafka")
    group.add_argument(
        "--brokers", help="HOST:PORT,...; without it, topics are Parquet folders"
    )
    group.add_argument(
        "--kafka-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further option of Spark's Kafka connector, such as kafka.security.protocol=SSL",
    )


def _add_sink_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("output")
    sink_group = group.add_mutually_exclusive_group(required=required)
    sink_group.add_argument("--output-folder", help="append to a Parquet folder")
    sink_group.add_argument("--output-table", help="append to a table of the catalog")
    sink_group.add_argument("--output-topic", help="publish to a Kafka topic")
    sink_group.add_argument(
        "--console", action="store_true", help="print each batch's first rows"
    )
    group.add_argument(
        "--output-brokers", help="where the output topic is, if not at --brokers"
    )


def _add_run_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("running")
    group.add_argument(
        "--checkpoint", required=True, help="shared folder; reuse it to resume"
    )
    group.add_argument(
        "--until-end", action="store_true", help="stop at the end of the input"
    )
    group.add_argument("--interval", help="time between batches, such as '1 minute'")
    group.add_argument("--partitions", type=int, help="shuffle and state partitions")
    group.add_argument("--max-batch-bytes", type=int, help="bytes of files per batch")
    group.add_argument(
        "--max-batch-messages", type=int, help="Kafka messages per batch"
    )
    group.add_argument(
        "--max-skew",
        type=span,
        default=RunOptions.max_skew,
        help="how far one partition may be read behind another (default: %(default)s)",
    )
    group.add_argument(
        "--late-folder", help="for later messages (default: in the checkpoint)"
    )


def _add_salting_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "spread",
        "Fixed at the first start, when the customers who are busy by then are split too.",
    )
    for flag, side, default in (
        ("--spread", "scores", LIVE_SALTING.min_pieces),
        ("--profile-spread", "profiles", LIVE_SALTING.min_profile_pieces),
    ):
        help_text = f"tasks for every customer's {side} (default: %(default)s)"
        group.add_argument(
            flag, type=_parse_positive_int, default=default, help=help_text
        )


def _topic(name: str, given: Namespace) -> Topic:
    if given.brokers:
        return KafkaTopic(
            given.brokers, name, given.max_batch_messages, dict(given.kafka_option)
        )
    return TopicFolder(name, given.max_batch_bytes)


def _read_joined_stream(spark: SparkSession, given: Namespace) -> DataFrame:
    if given.brokers:
        kafka_sink = KafkaSink(
            given.brokers, given.joined_topic, dict(given.kafka_option)
        )
        return kafka_sink.follow(spark, PAIR_ID_COLUMNS, given.max_batch_messages)
    return FolderSink(given.joined_topic).follow(spark, given.max_batch_bytes)


def _sink(spark: SparkSession, given: Namespace) -> Sink | None:
    if given.output_folder:
        return FolderSink(given.output_folder)
    if given.output_table:
        return TableSink(given.output_table)
    if given.console:
        return ConsoleSink()
    if not given.output_topic:
        return None
    brokers = given.output_brokers or given.brokers
    if not brokers:
        raise SystemExit("--output-topic needs --brokers or --output-brokers")
    return KafkaSink(brokers, given.output_topic, dict(given.kafka_option))


def _run(spark: SparkSession, given: Namespace) -> RunOptions:
    return RunOptions(
        given.checkpoint,
        given.until_end,
        given.interval,
        given.partitions,
        given.max_skew,
        given.late_folder,
    )


_OptionAdder = Callable[[ArgumentParser], object]


class _ParameterSpec(NamedTuple):
    """The CLI options for a job parameter and the function that builds its value from them."""

    declarations: tuple[_OptionAdder, ...]
    value: Callable[[SparkSession, Namespace], Any]


def _required_option(flag: str, help_text: str) -> _OptionAdder:
    return lambda parser: parser.add_argument(flag, required=True, help=help_text)


_PARAMETER_SPECS = {
    "spark": _ParameterSpec((), lambda spark, given: spark),
    "data_dir": _ParameterSpec(
        (_required_option("--archive", "folder with the archived tables"),),
        lambda spark, given: given.archive,
    ),
    "topic": _ParameterSpec(
        (_required_option("--topic", "topic to read"), _add_kafka_options),
        lambda spark, given: _topic(given.topic, given),
    ),
    "risk_topic": _ParameterSpec(
        (
            _required_option("--risk-topic", "topic of the risk scores"),
            _add_kafka_options,
        ),
        lambda spark, given: _topic(given.risk_topic, given),
    ),
    "change_topic": _ParameterSpec(
        (
            _required_option("--change-topic", "topic of the store's changes"),
            _add_kafka_options,
        ),
        lambda spark, given: _topic(given.change_topic, given),
    ),
    "published": _ParameterSpec(
        (
            _required_option("--joined-topic", "where the risk join publishes"),
            _add_kafka_options,
        ),
        _read_joined_stream,
    ),
    "lines": _ParameterSpec(
        (_required_option("--log-folder", "folder in which text files land"),),
        lambda spark, given: read_lines_stream(
            spark, given.log_folder, given.max_batch_bytes
        ),
    ),
    "server_lines": _ParameterSpec(
        (
            _required_option(
                "--log-folder", "folder with one subfolder server_name=NAME per server"
            ),
        ),
        lambda spark, given: read_server_lines_stream(
            spark, given.log_folder, given.max_batch_bytes
        ),
    ),
    "export": _ParameterSpec(
        (_required_option("--export", "the exported customer list, in Parquet"),),
        lambda spark, given: spark.read.schema(CUSTOMER_EXPORT.schema).parquet(
            given.export
        ),
    ),
    "sink": _ParameterSpec((_add_sink_options, _add_kafka_options), _sink),
    "publish_to": _ParameterSpec(
        (partial(_add_sink_options, required=False), _add_kafka_options), _sink
    ),
    "spread": _ParameterSpec(
        (_add_salting_options,),
        lambda spark, given: JoinSpread({}, {}, given.spread, given.profile_spread),
    ),
    "run": _ParameterSpec((_add_run_options,), _run),
}

_PATH_OPTION_HELP = {
    "table_path": "folder of the stored table",
    "folder": "folder that the job appends to",
    "set_aside_folder": "folder for the readings that are not on time",
    "old_checkpoint": "checkpoint of the stopped join whose state is taken over",
}
_CONVERTERS = {int: int, float: float, str: str, datetime: utc_time, timedelta: span}


def add_function_options(parser: ArgumentParser, function: Callable) -> None:
    """Add the options needed to call `function` to the parser."""
    option_adders: dict[_OptionAdder, None] = {}
    for name, parameter in inspect.signature(function).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if name in _PARAMETER_SPECS:
            option_adders.update(dict.fromkeys(_PARAMETER_SPECS[name].declarations))
        elif name in _PATH_OPTION_HELP:
            required = default is parameter.empty
            help_suffix = (
                ""
                if required
                else " (default: a scratch folder that ends with the run)"
            )
            parser.add_argument(
                flag, required=required, help=_PATH_OPTION_HELP[name] + help_suffix
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            converter = _CONVERTERS[type(default[0])]
            default_text = ", ".join(map(str, default))
            parser.add_argument(
                flag,
                type=converter,
                nargs="+",
                default=default,
                help=f"default: {default_text}",
            )
        elif default is not None:
            converter = _CONVERTERS[type(default)]
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
    for add_options in option_adders:
        add_options(parser)


def call_with_options(function: Callable, spark: SparkSession, given: Namespace) -> Any:
    """Call `function` with the parsed values of the options added by `add_function_options`."""
    kwargs = {}
    for name in inspect.signature(function).parameters:
        if name in _PARAMETER_SPECS:
            kwargs[name] = _PARAMETER_SPECS[name].value(spark, given)
        elif name in given:
            kwargs[name] = getattr(given, name)
    return function(**kwargs)
