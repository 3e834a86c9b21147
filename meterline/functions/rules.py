"""The five cleaning rules shared by filters, audits and streaming jobs."""

from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from meterline.functions.measures import (
    DROPOFF_TIME,
    DURATION_MINUTES,
    FARE_PER_MILE,
    PICKUP_TIME,
)

# The input columns of each rule. Failures are reported in this order.
RULE_COLUMNS = {
    "distance": ("trip_distance",),
    "fare": ("fare_amount",),
    "passengers": ("passenger_count",),
    "duration": (PICKUP_TIME, DROPOFF_TIME),
    "fare_per_mile": ("fare_amount", "trip_distance"),
}

# The `TripRules` field that holds each rule's upper bound.
RULE_BOUND_FIELDS = {
    "distance": "max_distance",
    "fare": "max_fare",
    "passengers": "max_passengers",
    "duration": "max_minutes",
    "fare_per_mile": "max_fare_per_mile",
}


@dataclass(frozen=True)
class TripRules:
    """Upper bounds for trip validation. All are exclusive except `max_passengers`.

    A trip is *valid* when its recorded distance, fare and passenger count are in range, and *kept*
    when its derived duration and fare per mile are too. A check on a null returns null, which
    filters and `count_if` treat as a failure; NaN compares greater than every bound.
    """

    max_distance: float = 100
    max_fare: float = 1000
    max_passengers: int = 6
    max_minutes: float = 180
    max_fare_per_mile: float = 50

    def is_valid(self) -> Column:
        return expr(" AND ".join(self._recorded_value_tests().values()))

    def is_kept(self) -> Column:
        return expr(" AND ".join(self._tests().values()))

    def failures(self) -> dict[str, Column]:
        """Return a non-null flag for each rule that is true when the row fails it."""
        return {
            name: expr(f"({predicate}) IS NOT TRUE")
            for name, predicate in self._tests().items()
        }

    def _recorded_value_tests(self) -> dict[str, str]:
        return {
            "distance": _positive_below("trip_distance", self.max_distance),
            "fare": _positive_below("fare_amount", self.max_fare),
            "passengers": f"passenger_count > 0 AND passenger_count <= {self.max_passengers:d}",
        }

    def _tests(self) -> dict[str, str]:
        return {
            **self._recorded_value_tests(),
            "duration": _positive_below(DURATION_MINUTES, self.max_minutes),
            "fare_per_mile": f"{FARE_PER_MILE} < {self._raw_fare_per_mile_bound()}D",
        }

    def _raw_fare_per_mile_bound(self) -> float:
        """Return the bound for the unrounded ratio. The limit applies after rounding (49.995 -> 50)."""
        bound = Decimal(str(self.max_fare_per_mile)).quantize(
            Decimal("0.01"), ROUND_CEILING
        )
        return float(bound - Decimal("0.005"))


def _positive_below(value: str, bound: float) -> str:
    return f"{value} > 0 AND {value} < {float(bound)}D"


DEFAULT_RULES = TripRules()
