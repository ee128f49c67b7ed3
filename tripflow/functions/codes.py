"""Lookup tables for trip record codes, and conversion between codes and labels."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName

# Labels for the data publisher's payment, rate and store-and-forward codes.
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/Unknown",
}
STORE_AND_FORWARD_FLAGS = {"Y": True, "N": False}

CREDIT_CARD = PAYMENT_LABELS[1]
STANDARD_RATE = RATE_LABELS[1]


def decode(code: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map a code to its label, returning null for null or unmapped codes."""
    lookup_map = F.create_map(
        *(F.lit(item) for pair in labels.items() for item in pair)
    )
    return F.try_element_at(lookup_map, code)


def encode(label: ColumnOrName, labels: Mapping[Any, Any]) -> Column:
    """Map a label to its code. This is the inverse of ``decode``."""
    return decode(label, {text: code for code, text in labels.items()})
