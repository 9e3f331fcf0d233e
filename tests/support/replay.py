"""Sequential reference implementations for checking the partitioned, order-dependent operators."""

import math
from datetime import timedelta

from tests.support.compare import run_expected_sql


def load_ordered_trades(folder: str, source: str = "good_trades") -> list[dict]:
    return run_expected_sql(folder, source).sort_by("seq").to_pylist()


def compute_index_levels(
    folder: str, source: str = "good_trades"
) -> list[tuple[str, dict, float]]:
    """Return ``(index, trade, level)`` after each member trade, re-summing all components."""
    members_by_symbol = {}
    components_by_index = {}
    levels = []
    for member in run_expected_sql(folder, "members").to_pylist():
        members_by_symbol.setdefault(member["symbol"], []).append(member)
    for trade in load_ordered_trades(folder, source):
        for member in members_by_symbol.get(trade["symbol"], []):
            components = components_by_index.setdefault(member["index_name"], {})
            components[trade["symbol"]] = trade["price"] * member["weight"]
            level = math.fsum(components.values()) / member["divisor"]
            levels.append((member["index_name"], trade, level))
    return levels


def releases(
    folder: str, limit_seconds: int, source: str = "good_trades"
) -> list[tuple]:
    """Return ``(index, seq, released symbol, level)`` for each throttle timer that fires."""
    stream_times = {}
    timers_by_index = {}
    released = []
    for index, trade, level in compute_index_levels(folder, source):
        stream_time = stream_times[index] = max(
            stream_times.get(index, trade["ts"]), trade["ts"]
        )
        timers = timers_by_index.setdefault(index, {})
        timers.setdefault(
            trade["symbol"], trade["ts"] + timedelta(seconds=limit_seconds)
        )
        for symbol in [
            symbol for symbol, deadline in timers.items() if deadline <= stream_time
        ]:
            del timers[symbol]
            released.append((index, trade["seq"], symbol, level))
    return released


def compute_smoothed_prices(folder: str) -> list[tuple]:
    """Return ``(seq, symbol, price EMA)`` after each trade with a positive volume and price."""
    ema_by_symbol, rows = {}, []
    for trade in load_ordered_trades(folder, "positive_trades"):
        symbol, price = trade["symbol"], trade["price"]
        ema_by_symbol[symbol] = 0.1 * price + 0.9 * ema_by_symbol.get(symbol, price)
        rows.append((trade["seq"], symbol, ema_by_symbol[symbol]))
    return rows
