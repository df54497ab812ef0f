"""Business rules and code lists that analysts can edit without changing job code."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from datetime import date, timedelta

# Valid codes for a trip record.
VENDORS = (1, 2, 6, 7)
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_TYPES = (0, 1, 2, 3, 4, 5, 6)
STORE_AND_FORWARD_FLAGS = ("Y", "N")

# Codes and labels with a specific business meaning.
APP_PAYMENT = 0
CARD_PAYMENT = 1
CASH_PAYMENT = 2
METERED_RATE = 1
STORE_AND_FORWARD_YES = "Y"
AIRPORT_SERVICE_ZONE = "Airports"

# Payment types for which the meter does not capture tips: cash, waived, disputed, not recorded, cancelled.
UNOBSERVED_TIP_PAYMENTS = (2, 3, 4, 5, 6)

# Payment types for which a negative total is expected: waived, disputed, cancelled.
REFUND_PAYMENTS = (3, 4, 6)

# Tip capture is assumed to be broken when the share of zero-tip card trips exceeds this threshold.
ZERO_TIP_LIMIT = 0.15


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]


REPORTING_PERIOD = Period(date(2026, 1, 1), date(2026, 4, 1))


@dataclass(frozen=True)
class SuspectBounds:
    """Inclusive bounds on plausible values. Out-of-range records are kept but flagged as suspect."""

    min_distance: float = 0
    max_distance: float = 100
    min_fare: float = 0
    max_fare: float = 1000
    min_passengers: int = 0
    max_passengers: int = 8

    def __post_init__(self) -> None:
        for column, (low, high) in self.ranges.items():
            if not -math.inf < low <= high < math.inf:
                raise ValueError(
                    f"the range {low}..{high} for {column} is empty or not finite"
                )

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        """The (min, max) bounds, keyed by staged column name."""
        return {
            "trip_distance_miles": (self.min_distance, self.max_distance),
            "fare_amount_usd": (self.min_fare, self.max_fare),
            "passenger_count": (self.min_passengers, self.max_passengers),
        }


@dataclass(frozen=True)
class Rules:
    """Cleansing rules: drop records outside ``period`` or below ``fare_floor``, and flag those outside ``bounds``."""

    period: Period = REPORTING_PERIOD
    bounds: SuspectBounds = SuspectBounds()
    fare_floor: float = -10

    def to_dict(self) -> dict:
        """Return the rules as a JSON-compatible dict, to be stored with the tables built from them."""
        period = [self.period.start.isoformat(), self.period.end.isoformat()]
        return {
            "period": period,
            "bounds": asdict(self.bounds),
            "fare_floor": self.fare_floor,
        }

    @classmethod
    def from_dict(cls, data: dict) -> Rules:
        """Build rules from the output of :meth:`to_dict`."""
        period = Period(*map(date.fromisoformat, data["period"]))
        return cls(period, SuspectBounds(**data["bounds"]), data["fare_floor"])


DEFAULT_RULES = Rules()
