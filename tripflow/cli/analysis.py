"""Read-only commands for running analyses and queries."""

import inspect
import tomllib
from argparse import Namespace
from typing import Any

from tripflow import catalog
from tripflow.cli.command import Outcome, UsageError, command
from tripflow.cli.options import Context

# Analysis arguments supplied by dedicated CLI options, mapped to (required options, provider function).
_ARGUMENT_PROVIDERS = {
    "raw": (("raw", "months"), lambda context, options: context.delivery.trips),
    "trips": (("store",), lambda context, options: context.trips),
    "zones": (("zones",), lambda context, options: context.zones),
    "months": (("months",), lambda context, options: options.months),
}


def _parse_literal(text: str) -> Any:
    """Parse a TOML literal, such as a number, date or list, falling back to the original string."""
    try:
        return tomllib.loads(f"value = {text}")["value"]
    except tomllib.TOMLDecodeError:
        return text


def _resolve_argument(context: Context, options: Namespace, argument: str) -> Any:
    if argument not in _ARGUMENT_PROVIDERS:
        raise UsageError(f"{options.name} needs --set {argument}=VALUE")
    required_options, provider = _ARGUMENT_PROVIDERS[argument]
    if missing_options := [
        f"--{option}" for option in required_options if not getattr(options, option)
    ]:
        raise UsageError(f"{options.name} needs {' and '.join(missing_options)}")
    return provider(context, options)


@command(
    optional="--months --raw --zones --store --set", choices=catalog.all_analyses()
)
def analyse(context: Context, options: Namespace) -> Outcome:
    """Run a quality check, report or model on your raw folder or store."""
    analysis = catalog.all_analyses()[options.name]
    settable = [
        name
        for name in inspect.signature(analysis).parameters
        if name not in (*_ARGUMENT_PROVIDERS, "rules")
    ]
    arguments = {name: _parse_literal(text) for name, text in options.set}
    if not arguments.keys() <= set(settable):
        raise UsageError(
            f"the parameters of {options.name} are: {', '.join(settable) or 'none'}"
        )
    for name in catalog.required_arguments(analysis):
        if name not in arguments:
            arguments[name] = _resolve_argument(context, options, name)
    return Outcome(analysis(**arguments))


@command("--data", choices=catalog.all_queries())
def query(context: Context, options: Namespace) -> Outcome:
    """Run a built-in query on a dataset folder."""
    return Outcome(catalog.all_queries()[options.name](context.spark, options.data))
