"""Decoding of the coded trip columns into labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.codes import MONTHLY, LabelSet


def decode_code(c: str | Column, labels: dict[int, str], default: str | None) -> Column:
    """A CASE over ``labels``; codes compare as numbers (1 and 1.0 alike), any other
    code or NULL gives ``default``."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, label in labels.items():
        cond = col == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


# Input column -> (output column, how it changes). Columns not listed pass through.
def _replacements(labels: LabelSet) -> dict[str, tuple[str, Column]]:
    return {
        "VendorID": ("vendor", decode_code("VendorID", labels.vendor, labels.vendor_default)),
        "RatecodeID": ("rate_type", decode_code("RatecodeID", labels.rate, labels.rate_default)),
        "payment_type": (
            "payment_type",
            decode_code("payment_type", labels.payment, labels.payment_default),
        ),
        "PULocationID": ("pu_location_id", F.col("PULocationID")),
        "DOLocationID": ("do_location_id", F.col("DOLocationID")),
        "Airport_fee": ("airport_fee", F.col("Airport_fee")),
    }


def decode_trip_codes(trips: DataFrame, labels: LabelSet = MONTHLY) -> DataFrame:
    """Replace vendor, rate and payment codes by labels and rename the two zone ids
    and the airport fee, in place: every other column passes through in order and no
    row is added or removed."""
    replacements = _replacements(labels)
    projection = []
    for name in trips.columns:
        if name in replacements:
            out, expr = replacements[name]
            projection.append(expr.alias(out))
        else:
            projection.append(F.col(name))
    return trips.select(*projection)
