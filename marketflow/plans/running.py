"""Running aggregates over whole histories, without putting a hot key into one task.

Each slice of a key gets its own window. The aggregate of the preceding slices is computed from one
pre-aggregated row per key and slice, and combined with the window's result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr, isnotnull, last, max_by, when

from marketflow.plans.slicing import (
    SLICE,
    UNSLICED,
    repartition_by_slice,
    assign_slices,
)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of a column that skips nulls.

    With ``exclusive``, a row's result covers only the rows before it.
    """

    column: str
    exclusive: bool = False

    def accumulate(self, column: str) -> Column:
        """Return the aggregate as a window function over ordered rows."""
        raise NotImplementedError

    def summarise(self, sort_key: Column) -> Column:
        """Return the aggregate over a whole slice, whose rows may be in any order."""
        return self.accumulate(self.column)

    def combine(self, earlier: str, later: str) -> str:
        """Return SQL that merges the partial aggregates of two consecutive ranges of rows."""
        raise NotImplementedError


class Sum(RunningAggregate):
    """The running sum."""

    def accumulate(self, column: str) -> Column:
        return F.sum(column)

    def combine(self, earlier: str, later: str) -> str:
        return f"coalesce({earlier} + {later}, {later}, {earlier})"


class Max(RunningAggregate):
    """The running maximum."""

    def accumulate(self, column: str) -> Column:
        return F.max(column)

    def combine(self, earlier: str, later: str) -> str:
        return f"greatest({earlier}, {later})"


class Min(RunningAggregate):
    """The running minimum."""

    def accumulate(self, column: str) -> Column:
        return F.min(column)

    def combine(self, earlier: str, later: str) -> str:
        return f"least({earlier}, {later})"


class Last(RunningAggregate):
    """The latest non-null value."""

    def accumulate(self, column: str) -> Column:
        return last(column, ignorenulls=True)

    def summarise(self, sort_key: Column) -> Column:
        return max_by(self.column, when(isnotnull(self.column), sort_key))

    def combine(self, earlier: str, later: str) -> str:
        return f"coalesce({later}, {earlier})"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    backward: bool = False,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's rows up to the current row.

    ``order_by`` names integer columns that together uniquely identify a row within its key;
    ``backward`` reverses the order. Neither key nor ordering columns may be null.
    """
    sliced = assign_slices(df, order_by, keys)
    return with_sliced_running_aggregates(
        sliced, keys, order_by, aggregates, backward
    ).drop(SLICE)


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    backward: bool = False,
    digest: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but for pre-sliced rows, so steps can share slices.

    ``digest`` is an optional smaller or cheaper DataFrame with the same totals per key and slice.
    """
    prior_aggs = {f"_before_{name}": agg for name, agg in aggregates.items()}
    prior_totals = aggregate_prior_slices(
        df if digest is None else digest, keys, order_by, prior_aggs, backward
    )
    if not keys and len(order_by) == 1:
        df = repartition_by_slice(df)
        prior_totals = repartition_by_slice(prior_totals)

    slice_window = Window.partitionBy(SLICE, *keys).orderBy(
        *map(desc if backward else asc, order_by)
    )
    partial_results = df.withColumns(
        {
            name: agg.accumulate(agg.column).over(
                slice_window.rowsBetween(
                    Window.unboundedPreceding, -1 if agg.exclusive else 0
                )
            )
            for name, agg in aggregates.items()
        }
    )
    combine_exprs = [
        f"{agg.combine(f'_before_{name}', name)} AS {name}"
        for name, agg in aggregates.items()
    ]
    # The window output is already partitioned and sorted as the sort-merge join requires.
    joined = partial_results.join(prior_totals.hint("merge"), [SLICE, *keys], "left")
    return joined.selectExpr(*df.columns, *combine_exprs)


def aggregate_prior_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    backward: bool = False,
) -> DataFrame:
    """Return one row per key and slice, with each aggregate over the key's preceding slices."""
    order_exprs = [f"~{name}" if backward else name for name in order_by]
    sort_key = expr(
        f"struct({', '.join(order_exprs)})" if len(order_exprs) > 1 else order_exprs[0]
    )
    slice_aggs = [
        agg.summarise(sort_key).alias(name) for name, agg in aggregates.items()
    ]
    # Without keys, every row is in a slice.
    sliced = df.filter(f"{SLICE} != {UNSLICED}") if keys else df
    totals = sliced.groupBy(SLICE, *keys).agg(*slice_aggs)
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(SLICE) if backward else SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = [
        agg.accumulate(name).over(prior_window).alias(name)
        for name, agg in aggregates.items()
    ]
    return totals.select(SLICE, *keys, *prior_aggs)
