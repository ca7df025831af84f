"""The command line: every job and query is a command, and its parameters are the options."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanwise import catalog
from spanwise.functions.dates import Horizon
from spanwise.session import build_session
from spanwise.sources.store import publish
from spanwise.streaming.drops import Pace

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Read a length of time such as ``90s``, ``30m``, ``4h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


_OPTION_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    Sequence[int]: {"type": int, "metavar": "N", "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    Horizon: {"type": Horizon.parse, "metavar": "FIRST_DAY/LAST_DAY"},
}


def build_parser() -> argparse.ArgumentParser:
    """The parser for ``job``, ``stream`` and ``query`` commands."""
    parser = argparse.ArgumentParser(prog="spanwise", description=__doc__)
    groups = parser.add_subparsers(required=True)
    for name, summary, functions in (
        ("job", "run a batch job between locations", catalog.JOBS),
        ("stream", "keep a table current from dropped files", catalog.STREAMS),
        ("query", "run a ready-made query on a folder of tables", catalog.QUERIES),
    ):
        group = groups.add_parser(name, help=summary)
        commands = group.add_subparsers(required=True, metavar="NAME")
        for function in functions:
            description = inspect.getdoc(function).replace("``", "")
            headline = description.splitlines()[0].replace("%", "%%")
            command = commands.add_parser(
                function.__name__, help=headline, description=description
            )
            command.set_defaults(function=function, save=None)
            for parameter in _cli_parameters(function):
                _add_option(command, parameter)
            if name == "query":
                command.add_argument(
                    "--save", metavar="LOCATION", help="store the result there"
                )
            if name != "stream":
                command.add_argument(
                    "--show", type=int, default=20, help="how many rows to print"
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spanwise").setLevel(logging.INFO)
    arguments = {
        parameter.name: (
            Pace(options.every, options.max_files)
            if parameter.annotation is Pace
            else getattr(options, parameter.name)
        )
        for parameter in _cli_parameters(options.function)
    }
    result = options.function(build_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        if options.save:
            result = publish(result, options.save, options.function.__name__)
        if options.show:
            result.show(options.show, truncate=40)
    else:
        print(*result, sep="\n")


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """All parameters but the session."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    kind = parameter.annotation
    if kind is Pace:
        command.add_argument(
            "--every", **_OPTION_TYPES[timedelta], help="keep looking for files"
        )
        command.add_argument(
            "--max-files", **_OPTION_TYPES[int], help="files per micro-batch"
        )
        return
    settings = dict(_OPTION_TYPES.get(kind, {}))
    if get_origin(kind) is Literal:
        settings["choices"] = get_args(kind)
    if parameter.default is parameter.empty:
        settings["required"] = True
    else:
        settings |= {"default": parameter.default, "help": "default: %(default)s"}
    flag = "data" if parameter.name == "sf_dir" else parameter.name.replace("_", "-")
    command.add_argument(f"--{flag}", dest=parameter.name, **settings)
