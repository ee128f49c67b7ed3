"""Split raw trips into clean and quarantined trips."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripflow.functions.validity import any_non_positive, is_valid
from tripflow.operators import enrichment
from tripflow.operators.survivors import keep_first
from tripflow.rules import DEFAULT_RULES, Rules
from tripflow.schema import CLEAN_SCHEMA, DROPOFF, MONTH, PICKUP, ROUTE

# The trip key with its most selective column first, which lets Spark sort on the key prefix alone.
DEDUP_KEY = (PICKUP, *ROUTE, MONTH)

# Deduplication keeps the first row per key, ordered by these decoded columns. All other clean columns
# derive from these and the key, so the result does not depend on row order or partitioning.
DEDUP_ORDER = (
    DROPOFF,
    "total_amount",
    "VendorID",
    "passenger_count",
    "trip_distance",
    "store_and_fwd_flag_bool",
    "fare_amount",
    "tip_amount",
    "payment_type",
    "RatecodeID",
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Maps each derived clean column to the last DEDUP_ORDER column it depends on.
_COLUMN_DEPENDENCIES = {
    "trip_duration": DROPOFF,
    "average_speed": "trip_distance",
    "is_zero_distance_trip": "trip_distance",
    "Airport_fee": "airport_fee",
}

# Clean columns produced by each enrichment step.
_CODE_COLUMNS = {"payment_type", "RatecodeID", "store_and_fwd_flag_bool"}
_FLAG_COLUMNS = {"is_airport_trip", "is_night_trip", "is_weekend_trip"}
_ZONE_COLUMNS = {"Pickup_Zone", "Dropoff_Zone", "trip_type"}
_DURATION_COLUMNS = {"trip_duration", "average_speed"}

CLEAN_COLUMNS = tuple(CLEAN_SCHEMA)


def get_dedup_order(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the shortest prefix of ``DEDUP_ORDER`` that determines the values of the given clean columns."""
    required_columns = {_COLUMN_DEPENDENCIES.get(name, name) for name in columns}
    prefix_length = max(
        (
            position
            for position, name in enumerate(DEDUP_ORDER, 1)
            if name in required_columns
        ),
        default=0,
    )
    return DEDUP_ORDER[:prefix_length]


def filter_valid_trips(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Decode timestamps and return the rows with positive measures and duration, including duplicates."""
    return enrichment.decode_times(raw).where(is_valid(rules.measures))


def deduplicate_valid_trips(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return one valid row per trip and monthly file, with its pickup date and the inputs needed for ``columns``."""
    order = get_dedup_order(columns)
    valid_trips = filter_valid_trips(raw, rules)
    if _CODE_COLUMNS.intersection(order):
        valid_trips = enrichment.decode_codes(valid_trips)
    return enrichment.add_pickup_date(
        keep_first(valid_trips.selectExpr(*DEDUP_KEY, *order), DEDUP_KEY, order)
    )


def to_clean_schema(
    enriched: DataFrame, data_version: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Add duration, speed and audit columns to enriched trips, and project them to the clean schema."""
    if _DURATION_COLUMNS.intersection(columns):
        enriched = enrichment.add_duration(enriched)
    if "average_speed" in columns:
        enriched = enrichment.add_speed(enriched)
    with_audit_columns = enrichment.add_audit_columns(enriched, data_version)
    return with_audit_columns.withColumnRenamed(
        "airport_fee", "Airport_fee"
    ).selectExpr(*columns)


def complete(
    survivors: DataFrame,
    zones: DataFrame | None,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Enrich the output of ``deduplicate_valid_trips`` into clean trips, preserving partitioning and order."""
    if _FLAG_COLUMNS.intersection(columns):
        survivors = enrichment.add_flags(survivors, rules)
    if "is_zero_distance_trip" in columns:
        survivors = enrichment.add_zero_distance_flag(survivors)
    if _ZONE_COLUMNS.intersection(columns):
        if zones is None:
            raise ValueError("zone names and trip_type need the zones table")
        survivors = enrichment.add_zones(survivors, zones, rules)
    return to_clean_schema(survivors, rules.data_version, columns)


def clean_trips(
    raw: DataFrame,
    zones: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """Return one enriched row per valid trip and monthly file, using a single shuffle.

    Zone names and flags are added after the shuffle to reduce its size. Pass the ``columns`` you
    need rather than selecting them afterwards: the optimizer cannot tell that later tie-breakers
    never change earlier ones, so it would read and shuffle them all. ``zones`` is needed only for
    the zone names and ``trip_type``.
    """
    return complete(deduplicate_valid_trips(raw, rules, columns), zones, rules, columns)


def quarantined_trips(
    raw: DataFrame, zones: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return enriched rows that have a zero or negative measure, including duplicates."""
    return enrichment.enrich(raw.where(any_non_positive(rules.measures)), zones, rules)


def count_rows_by_month(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``source_month``."""
    return df.groupBy(MONTH).count().withColumnRenamed("count", "row_count")
