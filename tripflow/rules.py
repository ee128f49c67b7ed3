"""Versioned business rules for trip curation."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path

from tripflow.schema import MEASURES, ROUTE


@dataclass(frozen=True)
class Rules:
    """A versioned set of curation rules. The defaults match those used to build existing ``v1.0`` tables.

    Attributes:
        data_version: Version label written to every clean trip.
        measures: Columns that must be positive.
        airport_ids: Location IDs that classify a trip as an airport trip.
        night_hours: Pickup hours that classify a trip as a night trip.
        weekend_days: Pickup days that classify a trip as a weekend trip (1 = Sunday, 7 = Saturday).
        same_zone_by: The two columns that must be equal for an ``IntraZone`` trip.
    """

    data_version: str = "v1.0"
    measures: tuple[str, ...] = MEASURES
    airport_ids: tuple[int, ...] = (1, 132, 138, 140)
    night_hours: tuple[int, ...] = (20, 21, 22, 23, 0, 1, 2, 3, 4, 5, 6)
    weekend_days: tuple[int, ...] = (6, 7)
    same_zone_by: tuple[str, str] = ("Pickup_Zone", "Dropoff_Zone")


DEFAULT_RULES = Rules()

# Fixes known issues in v1.0: location 140 is not an airport, night ends at 06:00, the weekend is
# Saturday and Sunday, and zones are compared by ID because different zones can share a name.
CORRECTED_RULES = Rules(
    data_version="v1.1",
    airport_ids=(1, 132, 138),
    night_hours=(20, 21, 22, 23, 0, 1, 2, 3, 4, 5),
    weekend_days=(7, 1),
    same_zone_by=ROUTE,
)

RULES_BY_VERSION = {
    rules.data_version: rules for rules in (DEFAULT_RULES, CORRECTED_RULES)
}


def read_rules(path: str) -> Rules:
    """Load rules from a TOML file containing a custom ``data_version`` and any overrides of the defaults."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    if unknown_keys := config.keys() - {field.name for field in fields(Rules)}:
        raise ValueError(f"unknown rules {sorted(unknown_keys)}")
    if config.get("data_version") in (None, *RULES_BY_VERSION):
        raise ValueError("changed rules need a data_version of their own")
    return Rules(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
    )
