"""Code tables of the trip feed.

Two label sets exist: the monthly run's (the default) and the backfill's, which words
five labels differently and leaves unknown payment codes NULL. Labels are exact text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Meter vendor codes -> vendor label (same in both sets).
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

# Rate codes -> rate label, monthly wording.
RATE_LABELS_MONTHLY = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

# Rate codes -> rate label, backfill wording.
RATE_LABELS_BACKFILL = {
    1: "Standard Rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated Rate",
    6: "Group",
}

# Payment codes -> payment label, monthly wording.
PAYMENT_LABELS_MONTHLY = {
    0: "Flex Fare trip",
    1: "Credit Card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Payment codes -> payment label, backfill wording.
PAYMENT_LABELS_BACKFILL = {
    0: "Flex Fare Trip",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class LabelSet:
    """Labels for the three coded trip columns, with the default for other codes."""

    vendor: dict[int, str] = field(default_factory=lambda: dict(VENDOR_LABELS))
    rate: dict[int, str] = field(default_factory=lambda: dict(RATE_LABELS_MONTHLY))
    payment: dict[int, str] = field(default_factory=lambda: dict(PAYMENT_LABELS_MONTHLY))
    vendor_default: str | None = UNKNOWN
    rate_default: str | None = UNKNOWN
    payment_default: str | None = UNKNOWN


MONTHLY = LabelSet()
BACKFILL = LabelSet(
    rate=dict(RATE_LABELS_BACKFILL),
    payment=dict(PAYMENT_LABELS_BACKFILL),
    payment_default=None,
)
