"""Column expressions shared by the operators: time helpers, code decoding and exact
money arithmetic. All are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from taxilake.functions.decode import decode_code, decode_trip_codes
from taxilake.functions.exact import (
    cents,
    exact_mean,
    exact_sum,
    round_half_away_div,
)
from taxilake.functions.time import (
    instant_micros,
    month_start,
    ntz,
    ntz_micros,
    pickup_date,
    trip_minutes,
    year_month,
)

__all__ = [
    "cents",
    "decode_code",
    "decode_trip_codes",
    "exact_mean",
    "exact_sum",
    "instant_micros",
    "month_start",
    "ntz",
    "ntz_micros",
    "pickup_date",
    "round_half_away_div",
    "trip_minutes",
    "year_month",
]
