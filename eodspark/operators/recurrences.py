"""Running state of the recursive indicators of one price series.

EMAs, MACD and the Wilder RSI are recurrences: each value depends on the
previous one, so they cannot be written as window aggregates without losing
exactness. The same state machine serves the batch enrichment (one grouped
pass per instrument) and the stream (state kept between micro-batches), so
both produce bit-identical values.

Definitions (bars numbered from 1, closes c_i):

* EMA(n): seeded at bar n with the mean of c_1..c_n, then
  ``e = e + (c - e) * k`` with ``k = 2 / (n + 1)``.
* MACD(12, 26, 9): slow EMA(26) seeded at bar 26 with the mean of c_1..c_26,
  fast EMA(12) seeded at bar 26 with the mean of c_15..c_26; ``d = fast -
  slow`` from bar 26; the signal EMA(9) of d is seeded at bar 34 with the mean
  of d over bars 26..34.
* RSI(6): changes from bar 2; at bar 7 the average gain and loss are the
  means over changes 2..7, then ``G = (G * 5 + gain) / 6``;
  ``rsi = 100 * G / (G + L)``, 0 when ``G + L`` is 0.

Seeds are exact means (``math.fsum``), so they do not depend on summation
order. Values are unrounded; rounding is applied to outputs only.
"""

from __future__ import annotations

import math

EMA_PERIODS = (12, 24, 50)
MACD_FAST = 12
MACD_SLOW = 26
MACD_SIGNAL = 9
RSI_PERIOD = 6

_HEAD = max(max(EMA_PERIODS), MACD_SLOW)
_SIGNAL_START = MACD_SLOW + MACD_SIGNAL - 1
_K_EMA = tuple(2.0 / (n + 1) for n in EMA_PERIODS)
_K_FAST = 2.0 / (MACD_FAST + 1)
_K_SLOW = 2.0 / (MACD_SLOW + 1)
_K_SIGNAL = 2.0 / (MACD_SIGNAL + 1)


class RecurrenceState:
    """Indicator state after the bars pushed so far."""

    __slots__ = ("n", "head", "ema", "fast", "slow", "d_head", "signal", "prev", "gains", "losses", "g", "l")

    def __init__(self):
        self.n = 0
        self.head = []
        self.ema = [None] * len(EMA_PERIODS)
        self.fast = None
        self.slow = None
        self.d_head = []
        self.signal = None
        self.prev = None
        self.gains = []
        self.losses = []
        self.g = None
        self.l = None

    def push(self, close: float):
        """Consume the next close; return ``(ema..., d, signal, rsi)`` for this bar."""
        self.n += 1
        n = self.n
        if n <= _HEAD:
            self.head.append(close)

        emas = self.ema
        for j, period in enumerate(EMA_PERIODS):
            e = emas[j]
            if e is not None:
                emas[j] = e + (close - e) * _K_EMA[j]
            elif n == period:
                emas[j] = math.fsum(self.head[:period]) / period

        d = None
        if self.slow is not None:
            self.slow = self.slow + (close - self.slow) * _K_SLOW
            self.fast = self.fast + (close - self.fast) * _K_FAST
        elif n == MACD_SLOW:
            self.slow = math.fsum(self.head[:MACD_SLOW]) / MACD_SLOW
            start = MACD_SLOW - MACD_FAST
            self.fast = math.fsum(self.head[start:MACD_SLOW]) / MACD_FAST
        if self.slow is not None:
            d = self.fast - self.slow
            if self.signal is not None:
                self.signal = self.signal + (d - self.signal) * _K_SIGNAL
            else:
                self.d_head.append(d)
                if n == _SIGNAL_START:
                    self.signal = math.fsum(self.d_head) / MACD_SIGNAL
                    self.d_head = []

        rsi = None
        if self.prev is not None:
            change = close - self.prev
            gain = change if change > 0 else 0.0
            loss = -change if change < 0 else 0.0
            if self.g is not None:
                self.g = (self.g * (RSI_PERIOD - 1) + gain) / RSI_PERIOD
                self.l = (self.l * (RSI_PERIOD - 1) + loss) / RSI_PERIOD
            else:
                self.gains.append(gain)
                self.losses.append(loss)
                if n == RSI_PERIOD + 1:
                    self.g = math.fsum(self.gains) / RSI_PERIOD
                    self.l = math.fsum(self.losses) / RSI_PERIOD
                    self.gains = []
                    self.losses = []
            if self.g is not None:
                total = self.g + self.l
                rsi = 100.0 * self.g / total if total != 0 else 0.0
        self.prev = close
        if n == _HEAD:
            self.head = []
        return (*emas, d, self.signal if self.signal is not None else None, rsi)

    def to_dict(self) -> dict:
        return {name: getattr(self, name) for name in self.__slots__}

    @classmethod
    def from_dict(cls, data: dict) -> "RecurrenceState":
        state = cls()
        for name in cls.__slots__:
            setattr(state, name, data[name])
        return state


RAW_COLUMNS = [f"_ema{n}" for n in EMA_PERIODS] + ["_macd_d", "_macd_signal", "_rsi"]


def series_recurrences(closes) -> tuple[list[tuple], RecurrenceState]:
    """Raw recurrence outputs for one ordered series of closes, and the state after it."""
    state = RecurrenceState()
    push = state.push
    return [push(c) for c in closes], state
