"""What the next bar of one price series needs to know of all bars before it.

Moving averages need the latest closes, streaks their length so far, and the
recurrences their running values. With these kept, a new bar is enriched
without reading the history again, and gets the very values that a pass over
the whole series gives.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import deque
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice

from eodspark.operators.recurrences import RecurrenceState

MA_PERIODS = (5, 20, 60, 120, 250)
PRICE_UNITS = 10_000
_CENTS = PRICE_UNITS // 100


def price_units(close: float) -> int:
    """The decimal price in units of 10^-4, however high it is."""
    return int((Decimal(repr(close)) * PRICE_UNITS).to_integral_value(ROUND_HALF_UP))


def exact_mean_cents(units_sum: int, n: int) -> int:
    """``units_sum / n`` in cents, rounded half to even, in integer arithmetic."""
    q, r = divmod(units_sum, n * _CENTS)
    if 2 * r > n * _CENTS or (2 * r == n * _CENTS and q % 2 == 1):
        q += 1
    return q


class SeriesState:
    """State of one series after its latest bar."""

    def __init__(self, data: dict | None = None):
        data = data or {}
        self.last_date = dt.date.fromisoformat(data["last_date"]) if data.get("last_date") else None
        self.units = deque(data.get("units", []), maxlen=max(MA_PERIODS))
        self.rising = data.get("rising", 0)
        self.falling = data.get("falling", 0)
        self.recurrences = RecurrenceState.from_dict(data["recurrences"]) if "recurrences" in data else RecurrenceState()

    @classmethod
    def after(cls, closes, last_date: dt.date, rising: int, falling: int, recurrences: RecurrenceState) -> SeriesState:
        """The state behind a series that was enriched as a whole."""
        state = cls()
        state.last_date, state.rising, state.falling, state.recurrences = last_date, rising, falling, recurrences
        state.units.extend(map(price_units, closes[-max(MA_PERIODS) :]))
        return state

    @classmethod
    def load(cls, text: str | None) -> SeriesState:
        return cls(json.loads(text) if text else None)

    def dump(self) -> str:
        return json.dumps(
            {
                "last_date": self.last_date.isoformat() if self.last_date else None,
                "units": list(self.units),
                "rising": self.rising,
                "falling": self.falling,
                "recurrences": self.recurrences.to_dict(),
            }
        )

    def accept(self, day: dt.date, close: float, rise_limit: int, fall_limit: int) -> tuple:
        """Take the next bar; return its averages, raw recurrences and two streaks."""
        self.last_date = day
        self.units.append(price_units(close))
        averages = [
            exact_mean_cents(sum(islice(reversed(self.units), n)), n) / 100 if len(self.units) >= n else None for n in MA_PERIODS
        ]
        self.rising = self.rising + 1 if rise_limit == 1 else 0
        self.falling = self.falling + 1 if fall_limit == 1 else 0
        return *averages, *self.recurrences.push(close), self.rising, self.falling
