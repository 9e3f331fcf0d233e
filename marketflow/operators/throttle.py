"""The index throttle, which limits how often each member makes its index publish.

In arrival order, a member's trade advances its index's clock to the trade's time, starts a timer
unless the member has one pending, and releases every timer whose deadline the clock has reached.
Each release publishes the index's level at that trade.

Every timer depends on the previous one, but no task has to scan a whole index. The only timer state
that a slice of trades needs for a member is its latest deadline, which allows three passes:

1. each slice builds transition tables that map any incoming deadline to an outgoing deadline;
2. each member's deadline is propagated through these tables, with one lookup per slice;
3. each slice computes its releases from its actual incoming deadlines.

A transition table has at most one entry per clock value within the limit. A *member state* (a row
of ``seats``) is keyed by slice, index, symbol and limit.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, max_by

from marketflow.functions.clock import MICROS_PER_SECOND
from marketflow.operators import indexes
from marketflow.operators.indexes import COARSE_UNIT
from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.slicing import SLICE, repartition_by_slice
from marketflow.plans.staging import stage

register_module_by_value(__name__)

DEFAULT_LIMIT_SECONDS = 10

PRICES_SCHEMA = "symbol string, seq bigint, ts timestamp, price double"
TIMERS_SCHEMA = "limit_seconds int, index_name string, symbol string, deadline bigint"

_TIMER_KEY = ["limit_seconds", "index_name", "symbol"]
_MEMBER_STATE_SCHEMA = (
    f"{SLICE} int, index_name string, symbol string, weight int, divisor double,"
    " price_before double, micros_before bigint, trades_before bigint, limit_seconds int"
)
_TRANSITION_SCHEMA = (
    f"{_MEMBER_STATE_SCHEMA}, up_to array<bigint>, hand_on array<bigint>"
)
_DEADLINE_SCHEMA = f"{_MEMBER_STATE_SCHEMA}, deadline_before bigint, deadline bigint"
_RELEASE_SCHEMA = (
    "limit_seconds int, index_name string, symbol string,"
    " seq bigint, micros bigint, index_level double, step bigint"
)

# Sentinels: the slice ID for state carried over from earlier trades, and the minimum timestamp.
_CARRIED_OVER = -1
_MIN_MICROS = -(1 << 63)


class ThrottleState(NamedTuple):
    """The state needed to resume throttling with later trades.

    ``prices`` holds each member's latest price and maximum timestamp, from which levels and clocks
    are derived. ``timers`` holds the deadline of each member's latest timer in microseconds; the
    timer is pending while its deadline is ahead of the clock.
    """

    prices: DataFrame
    timers: DataFrame


def partition_member_trades(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Partition index members' trades by slice, for reuse by every pass of :func:`throttle`."""
    return repartition_by_slice(indexes.sliced_member_trades(trades, members))


def throttle(
    trades: DataFrame,
    members: DataFrame,
    limits: Sequence[int] = (DEFAULT_LIMIT_SECONDS,),
    state: ThrottleState | None = None,
    dealt: bool = False,
) -> tuple[DataFrame, ThrottleState]:
    """Return the releases for each limit in seconds, and the state to resume from.

    A release's ``step`` is the position of its trade among the input trades of its index.

    With a ``state`` the passes are separate actions, which cannot share a shuffle. To shuffle only
    once, persist the result of :func:`partition_member_trades` until the releases are read, pass it
    as ``trades``, and set ``dealt`` to mark it as already partitioned.
    """
    sliced = trades if dealt else indexes.sliced_member_trades(trades, members)
    closes = stage(indexes.slice_closes(sliced))
    if state is not None:
        closes = closes.unionByName(
            state.prices.selectExpr("*", f"{_CARRIED_OVER} {SLICE}", "0 trades")
        )
    ticks = sliced.selectExpr(
        SLICE, "seq", "unix_micros(ts) AS micros", "symbol", "price"
    )
    if not dealt:
        ticks = repartition_by_slice(ticks)

    def apply_per_slice(seats: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = ticks.groupBy(SLICE).cogroup(
            repartition_by_slice(seats).groupBy(SLICE)
        )
        return cogrouped.applyInArrow(func, schema)

    def resolve_deadlines(tables: DataFrame) -> DataFrame:
        sorted_tables = tables.repartition(*_TIMER_KEY).sortWithinPartitions(
            *_TIMER_KEY, SLICE
        )
        return sorted_tables.mapInArrow(_propagate_deadlines, _DEADLINE_SCHEMA)

    transitions = apply_per_slice(
        _build_member_states(closes, members, limits),
        _build_transition_tables,
        _TRANSITION_SCHEMA,
    )
    if state is None:
        deadlines = resolve_deadlines(transitions)
    else:
        initial_transitions = state.timers.selectExpr(
            *_TIMER_KEY,
            f"{_CARRIED_OVER} AS {SLICE}",
            f"array({_MIN_MICROS}L) AS up_to",
            "array(deadline) AS hand_on",
        )
        # Stage the deadlines because both the releases and the next state read them.
        deadlines = stage(
            resolve_deadlines(
                transitions.unionByName(initial_transitions, allowMissingColumns=True)
            )
        )
    releases = apply_per_slice(
        deadlines.where(f"{SLICE} != {_CARRIED_OVER}"),
        _compute_releases,
        _RELEASE_SCHEMA,
    ).selectExpr(
        "limit_seconds",
        "index_name",
        "seq",
        "timestamp_micros(micros) AS ts",
        "symbol AS released_symbol",
        "index_level",
        "step",
    )

    prices = closes.groupBy("symbol").agg(
        F.max("seq").alias("seq"),
        F.max("ts").alias("ts"),
        max_by("price", "seq").alias("price"),
    )
    timers = deadlines.groupBy(*_TIMER_KEY).agg(
        max_by("deadline", SLICE).alias("deadline")
    )
    return releases, ThrottleState(prices, timers)


def _build_member_states(
    closes: DataFrame, members: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Build the member states at the start of each slice, for every index that trades in it."""
    member_closes = closes.where(f"{SLICE} != {_CARRIED_OVER}").join(members, "symbol")
    slice_members = (
        member_closes.select(SLICE, "index_name").distinct().join(members, "index_name")
    )
    return slice_members.join(
        indexes.carry_forward_prices(closes), [SLICE, "symbol"], "left"
    ).select(
        SLICE,
        "index_name",
        "symbol",
        "weight",
        "divisor",
        expr("coalesce(price, 0)").alias("price_before"),
        expr(f"coalesce(unix_micros(ts), {_MIN_MICROS}L)").alias("micros_before"),
        expr("coalesce(trades, 0)").alias("trades_before"),
        explode(lit(sorted(set(limits)))).alias("limit_seconds"),
    )


class _IndexSegment:
    """The trades for one index, slice and limit, numbered 0 to ``end - 1`` in arrival order.

    ``seat_of`` maps each trade to its member's row in ``seats``.
    """

    def __init__(self, ticks: pa.Table, seats: pa.Table, member_ids: np.ndarray):
        self.ticks = ticks
        self.seats = seats
        self.seat_of = member_ids
        self.end = len(ticks)
        self.by_seat = np.argsort(member_ids, kind="stable")
        self.opens_seat = np.diff(member_ids[self.by_seat], prepend=-1) != 0

        timestamps = ticks["micros"].to_numpy()
        self.limit = seats["limit_seconds"][0].as_py() * MICROS_PER_SECOND
        self.deadlines = timestamps + self.limit
        initial_clock = seats["micros_before"].to_numpy().max()
        self.clock_before = np.maximum.accumulate(np.append(initial_clock, timestamps))

        # Assuming each trade starts a timer, find the trades that release it and start the next.
        eligible_from = np.maximum(
            self.free_from(self.deadlines), np.arange(1, self.end + 1)
        )
        self.released_by, self.next_starter = eligible_from - 1, self.first_trade(
            member_ids, eligible_from
        )

    def free_from(self, deadlines: np.ndarray) -> np.ndarray:
        """Return the first position before which the clock reached each deadline, or ``end + 1``.

        The trade at the preceding position, if there is one, released the timer.
        """
        return np.searchsorted(self.clock_before, deadlines)

    def first_trade(self, seats: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each given member's first trade at or after its start position, or ``end``."""
        stride = self.end + 2
        sorted_keys = self.seat_of[self.by_seat] * stride + self.by_seat
        candidates = np.append(self.by_seat, self.end)[
            np.searchsorted(sorted_keys, seats * stride + starts)
        ]
        return np.where(
            np.append(self.seat_of, -1)[candidates] == seats, candidates, self.end
        )

    def levels(self) -> np.ndarray:
        """Return the index level after each trade.

        The coarse parts and the remainders are summed separately, as in the level series.
        """
        weights = self.seats["weight"].to_numpy()
        weighted_prices = self.ticks["price"].to_numpy() * weights[self.seat_of]
        components = np.append(
            weighted_prices, self.seats["price_before"].to_numpy() * weights
        )
        prev_positions = np.empty(self.end, np.int64)
        prev_positions[self.by_seat] = np.where(
            self.opens_seat,
            self.end + self.seat_of[self.by_seat],
            np.roll(self.by_seat, 1),
        )
        coarse = np.rint(components / COARSE_UNIT) * COARSE_UNIT
        weighted_sum = sum(
            part[self.end :].sum() + np.cumsum(part[: self.end] - part[prev_positions])
            for part in (coarse, components - coarse)
        )
        return weighted_sum / self.seats["divisor"][0].as_py()


def _split_into_segments(ticks: pa.Table, seats: pa.Table) -> Iterator[_IndexSegment]:
    """Split a slice by index and limit. A trade is shuffled once, however many indexes hold it."""
    ticks = ticks.sort_by("seq")
    symbols = ticks["symbol"].combine_chunks().dictionary_encode()
    tick_values = ticks.select(["seq", "micros", "price"])
    group_keys = ["index_name", "limit_seconds"]
    for row_indices in (
        seats.select(group_keys).to_pandas().groupby(group_keys).indices.values()
    ):
        member_states = seats.take(row_indices)
        symbol_to_member = pc.index_in(
            symbols.dictionary, member_states["symbol"]
        ).fill_null(-1)
        member_ids = symbol_to_member.to_numpy().astype(np.int64)[
            symbols.indices.to_numpy()
        ]
        matched_positions = np.flatnonzero(member_ids >= 0)
        yield _IndexSegment(
            tick_values.take(matched_positions),
            member_states,
            member_ids[matched_positions],
        )


def _build_transition_tables(ticks: pa.Table, seats: pa.Table) -> pa.Table:
    """Build the deadline transition table for each member state.

    An incoming deadline of at most ``up_to[i]`` maps to ``hand_on[i]``, using the first matching
    entry. A deadline above all bounds is unchanged, as no new timer starts.
    """
    tables = []
    for segment in _split_into_segments(ticks, seats):
        # A trade can start its member's first timer of the slice only if a deadline can fall
        # between it and the member's previous trade. No incoming deadline exceeds the initial
        # clock plus the limit.
        clock = segment.clock_before[segment.by_seat]
        max_deadlines = np.minimum(clock, segment.clock_before[0] + segment.limit)
        timer_starts = segment.by_seat[
            segment.opens_seat | (np.roll(clock, 1) < max_deadlines)
        ]
        member_ids = segment.seat_of[timer_starts]
        upper_bounds = segment.clock_before[timer_starts]
        out_deadlines = segment.deadlines[
            _find_chain_ends(segment.next_starter)[timer_starts]
        ]

        is_run_end = np.append(
            (np.diff(member_ids) != 0) | (np.diff(out_deadlines) != 0), True
        )
        table = segment.seats
        offsets = pa.array(
            np.searchsorted(member_ids[is_run_end], np.arange(len(table) + 1)),
            pa.int32(),
        )
        for name, values in (("up_to", upper_bounds), ("hand_on", out_deadlines)):
            table = table.append_column(
                name, pa.ListArray.from_arrays(offsets, values[is_run_end])
            )
        tables.append(table)
    return pa.concat_tables(tables).combine_chunks()


def _propagate_deadlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate each member's deadline through its transition tables, given in slice order."""
    current_key, deadline = None, _MIN_MICROS
    for batch in batches:
        offsets = batch["up_to"].offsets.to_pylist()
        upper_bounds = batch["up_to"].values.to_numpy()
        out_deadlines = batch["hand_on"].values.to_numpy()
        keys = zip(*[batch[name].to_pylist() for name in _TIMER_KEY])
        deadlines_before, deadlines_after = [], []
        for key, start, stop in zip(keys, offsets, offsets[1:]):
            if key != current_key:
                current_key, deadline = key, _MIN_MICROS
            deadlines_before.append(deadline)
            entry = start + upper_bounds[start:stop].searchsorted(deadline)
            if entry < stop:
                deadline = int(out_deadlines[entry])
            deadlines_after.append(deadline)
        yield (
            batch.drop_columns(["up_to", "hand_on"])
            .append_column("deadline_before", pa.array(deadlines_before, pa.int64()))
            .append_column("deadline", pa.array(deadlines_after, pa.int64()))
        )


def _compute_releases(ticks: pa.Table, seats: pa.Table) -> pa.Table:
    """Compute a slice's releases, for both incoming timers and timers started within it."""
    tables = []
    for segment in _split_into_segments(ticks, seats):
        all_member_ids = np.arange(len(segment.seats))
        eligible_from = segment.free_from(segment.seats["deadline_before"].to_numpy())
        timer_starts = _traverse_chains(
            segment.next_starter, segment.first_trade(all_member_ids, eligible_from)
        )

        release_positions = np.append(
            eligible_from - 1, segment.released_by[timer_starts]
        )
        member_ids = np.append(all_member_ids, segment.seat_of[timer_starts])
        in_slice = (release_positions >= 0) & (release_positions < segment.end)
        release_positions = release_positions[in_slice]
        member_ids = member_ids[in_slice]
        tables.append(
            segment.seats.select(_TIMER_KEY)
            .take(member_ids)
            .append_column("seq", segment.ticks["seq"].take(release_positions))
            .append_column("micros", segment.ticks["micros"].take(release_positions))
            .append_column("index_level", pa.array(segment.levels()[release_positions]))
            .append_column(
                "step",
                pc.add(release_positions + 1, pc.sum(segment.seats["trades_before"])),
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def _find_chain_ends(successor: np.ndarray) -> np.ndarray:
    """Return the last element of each element's chain. A successor past the array ends a chain."""
    jump = np.where(successor == len(successor), np.arange(len(successor)), successor)
    while not np.array_equal(doubled := jump[jump], jump):
        jump = doubled
    return jump


def _traverse_chains(successor: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return all elements on the disjoint chains from ``starts``, using pointer doubling."""
    end = len(successor)
    jump = np.append(successor, end)
    visited = starts[starts != end]
    while ((targets := jump[visited]) != end).any():
        visited = np.append(visited, targets[targets != end])
        jump = jump[jump]
    return visited
