"""Types and a decorator for declaring CLI commands, their options and their results."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class UsageError(Exception):
    """Raised when the supplied options are invalid for the command."""


class Outcome(NamedTuple):
    """A command's report and an optional SQL predicate (``trouble``) that flags rows needing attention."""

    report: DataFrame
    trouble: str | None = None


class Command(NamedTuple):
    """A CLI subcommand whose handler takes a ``Context`` and the parsed options.

    If ``choices`` is set, the selected choice is available as ``options.name``.
    """

    run: Callable[..., Outcome]
    required: list[str]
    optional: list[str]
    choices: Mapping[str, Callable] | None


def command(
    required: str = "",
    optional: str = "",
    choices: Mapping[str, Callable] | None = None,
) -> Callable[[Callable[..., Outcome]], Command]:
    """Declare the decorated function as a subcommand of the same name, with the given space-separated options."""
    return lambda handler: Command(handler, required.split(), optional.split(), choices)
