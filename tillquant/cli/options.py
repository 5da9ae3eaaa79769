"""Declaring commands, and the options that several of them share."""

import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from typing import TypeVar

from tillquant.sources.topics import Topic, open_topic
from tillquant.streaming.runner import StreamTarget

Option = Callable[[ArgumentParser], object]
Settings = TypeVar("Settings")


class CommandGroup:
    """A group of commands. Each is a function of the session and the arguments, and is named after that function."""

    def __init__(self):
        self._declared: list[tuple[Callable, tuple[Option, ...]]] = []

    def add(self, *options: Option) -> Callable[[Callable], Callable]:
        def declare(run: Callable) -> Callable:
            self._declared.append((run, options))
            return run

        return declare

    def add_to(self, subparsers) -> None:
        for run, options in self._declared:
            parser = subparsers.add_parser(
                run.__name__.replace("_", "-"),
                help=run.__doc__,
                description=run.__doc__,
                formatter_class=ArgumentDefaultsHelpFormatter,
            )
            parser.set_defaults(run=run)
            for add_option in options:
                add_option(parser)


def option(name: str, description: str, **settings) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **settings)


DATA_OPTION = option(
    "--data", "folder with the input tables, each as <name>.parquet", required=True
)
OUTPUT_OPTION = option(
    "--output",
    "folder for the tables; those of an earlier run are replaced",
    required=True,
)


def topic_options(parser: ArgumentParser) -> None:
    name = os.environ.get("KAFKA_TOPIC")
    parser.add_argument(
        "--broker",
        default=os.environ.get("KAFKA_BROKER"),
        help="Kafka servers, or $KAFKA_BROKER",
    )
    parser.add_argument(
        "--topic",
        default=name,
        required=not name,
        help="topic, or $KAFKA_TOPIC; without a broker, a folder",
    )


def stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the tables and the checkpoint; reuse it to resume",
    )
    parser.add_argument(
        "--interval",
        help="keep running with a batch this often, like '30 seconds'; else catch up",
    )


def topic_from_args(args: Namespace) -> Topic:
    return open_topic(args.topic, args.broker)


def target_from_args(args: Namespace) -> StreamTarget:
    return StreamTarget(args.output, args.interval)


def settings_from_args(settings: type[Settings], args: Namespace) -> Settings:
    """Fill a settings class from the options that are named like its fields."""
    return settings(
        **{field.name: getattr(args, field.name) for field in fields(settings)}
    )
