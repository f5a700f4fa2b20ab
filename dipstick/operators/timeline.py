"""Skew-aware window operations per key: lag, running aggregates and runs (gaps and islands).

Every operation has two phases. A window first processes each slice of a key independently, then the
slices of a split key are combined using one or two summary rows each. A window partition holds at most
one slice or one key's summaries, and the number of slices is bounded regardless of data size.
The number of shuffle partitions scales with the row count.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dipstick.operators.slicing import SLICE, Slicing, repartition_by_keys

Aggregate = Callable[[Column | str], Column]
"""``F.min``, ``F.max`` or ``F.sum``: aggregates that can also merge their own partial results."""

_COMBINERS = {
    F.min: F.least,
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
}


@dataclass(frozen=True)
class RunningAggregate:
    """A per-key window aggregate over rows up to the current position, from it onward, or over all rows."""

    aggregate: Aggregate
    value: Column | str
    reach: Literal["so_far", "onward", "all"] = "so_far"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key by a time or numeric column (their position), with skewed keys split into slices."""

    rows: DataFrame
    keys: list[str]
    order: str
    is_cut: bool
    may_be_cut: Column

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        keys: list[str],
        order_col: str,
        merge: dict[str, Aggregate] | None = None,
        measured_on: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``, whose ``order_col`` must not contain nulls.

        Rows at the same position cannot be split across slices. If a position is heavily duplicated, rows
        of skewed keys that differ only in the ``merge`` columns are pre-aggregated before the shuffle.
        ``measured_on`` is a cheaper DataFrame with similar keys and positions, used to pick slice boundaries.
        """
        slicing = Slicing.measure(
            df if measured_on is None else measured_on, keys, order_col
        )
        sliced = slicing.apply(df)
        if merge and slicing.has_pile:
            group_cols = [column for column in sliced.columns if column not in merge]
            agg_exprs = [
                aggregate(name).alias(name) for name, aggregate in merge.items()
            ]
            skewed_rows = (
                sliced.where(F.col(SLICE) > 0).groupBy(*group_cols).agg(*agg_exprs)
            )
            sliced = sliced.where(F.col(SLICE) == 0).unionByName(skewed_rows)
        # Spark drops constants from window partition keys, so partitioning by a constant SLICE would add a shuffle.
        sliced = repartition_by_keys(
            sliced, [*keys, SLICE] if slicing.cuts else keys, slicing.row_count
        )
        return cls(sliced, keys, order_col, bool(slicing.cuts), slicing.may_be_cut)

    @classmethod
    def of_points(
        cls,
        df: DataFrame,
        keys: list[str],
        order_col: str,
        merge: dict[str, Aggregate],
        measured_on: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline with one row per key and position, aggregating duplicates with ``merge``.

        Aggregating within the sorted slices avoids the extra shuffle of a ``groupBy``.
        """
        timeline = cls.of_rows(
            df.select(*keys, order_col, *merge), keys, order_col, merge, measured_on
        )
        peer_window = timeline.window.rangeBetween(Window.currentRow, Window.currentRow)
        points = timeline.rows.select(
            *keys,
            SLICE,
            order_col,
            *(
                aggregate(name).over(peer_window).alias(name)
                for name, aggregate in merge.items()
            ),
            F.lag(order_col)
            .over(timeline.window)
            .eqNullSafe(F.col(order_col))
            .alias("_repeat"),
        )
        return replace(timeline, rows=points.where(~F.col("_repeat")).drop("_repeat"))

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and slice, ordered by position."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(self.order)

    def where(self, condition: Column) -> "Timeline":
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add columns, which must not depend on rows at other positions."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_previous(self, **columns: str) -> "Timeline":
        """Add values from the key's previous row, given as ``alias=source``. Positions must be unique."""
        values = F.struct(
            *(F.col(source).alias(name) for name, source in columns.items())
        )
        df = self.rows.withColumn("_previous", F.lag(values).over(self.window))
        if self.is_cut:
            df = self._with_carry(
                df,
                summaries={"_last": F.max_by(values, self.order)},
                carried={"_carried": F.lag("_last").over(self._across_slices)},
            ).withColumn("_previous", F.coalesce("_previous", "_carried"))
        return replace(self, rows=df.select(*self.rows.columns, "_previous.*"))

    def with_running(self, **columns: RunningAggregate) -> "Timeline":
        """Add running aggregates. The window frame always includes all rows at the current position."""
        intra_slice_windows = {
            "so_far": self.window,
            "onward": self.window.orderBy(F.desc(self.order)),
            "all": self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        cross_slice_windows = {
            "so_far": self._across_slices.rowsBetween(Window.unboundedPreceding, -1),
            "onward": self._across_slices.orderBy(F.desc(SLICE)).rowsBetween(
                Window.unboundedPreceding, -1
            ),
            "all": Window.partitionBy(*self.keys),
        }
        partial_aggs = {}
        summaries = {}
        carried = {}
        final_aggs = {}
        for name, spec in columns.items():
            partial_aggs[name] = spec.aggregate(spec.value).over(
                intra_slice_windows[spec.reach]
            )
            summaries[name] = spec.aggregate(spec.value)
            carried[f"_{name}"] = spec.aggregate(name).over(
                cross_slice_windows[spec.reach]
            )
            combine = F.coalesce if spec.reach == "all" else _COMBINERS[spec.aggregate]
            final_aggs[name] = combine(F.col(f"_{name}"), F.col(name))
        df = self.rows.withColumns(partial_aggs)
        if self.is_cut:
            df = (
                self._with_carry(df, summaries, carried)
                .withColumns(final_aggs)
                .drop(*carried)
            )
        return replace(self, rows=df)

    def numbered(self, name: str) -> "Timeline":
        """Add a 1-based row number per key. Positions must be unique."""
        return self.with_running(**{name: RunningAggregate(F.sum, F.lit(1))})

    def runs(
        self, state_cols: list[str], keep: Column | None = None, **measures: Column
    ) -> "Timeline":
        """Return one row per maximal run of consecutive rows with equal ``state_cols`` (null-safe).

        Positions must be unique. ``run_first`` and ``run_last`` are the run's first and last positions,
        ``run_next`` is the key's next position, if any, and ``run_rows`` is the row count. Each
        measure must aggregate the column of the same name, so that it can be applied to partial
        runs and again to merge the results. Only runs that satisfy ``keep`` are returned.
        """
        keep = F.lit(True) if keep is None else keep
        position = F.col(self.order)
        single_row_runs = self.rows.withColumns(
            {
                "run_first": position,
                "run_last": position,
                "run_next": F.lit(None).cast(self.rows.schema[self.order].dataType),
                "run_rows": F.lit(1),
            }
        )
        runs = _merge_adjacent_runs(
            single_row_runs, [*self.keys, SLICE], state_cols, measures
        )
        if self.is_cut:
            at_boundary = (F.col(SLICE) > 0) & (
                (F.col("_run") == 1) | F.col("run_next").isNull()
            )
            # Merge runs at slice boundaries in one group per key; all other runs stay grouped by slice.
            partial_runs = runs.where(at_boundary | keep).withColumn(
                "_seam", F.when(at_boundary, -1).otherwise(F.col(SLICE))
            )
            runs = _merge_adjacent_runs(
                partial_runs,
                [*self.keys, "_seam"],
                state_cols,
                {**measures, SLICE: F.min(SLICE)},
            )
        return replace(
            self, rows=runs.where(keep).drop("_run", "_seam"), order="run_first"
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def _with_carry(
        self, df: DataFrame, summaries: dict[str, Column], carried: dict[str, Column]
    ) -> DataFrame:
        """Aggregate each slice of the split keys and join the cross-slice ``carried`` values onto ``df``.

        The broadcast has one row per slice, so it is bounded by the size of the sample used for slicing.
        """
        slice_key = F.struct(SLICE, *self.keys)
        carry_values = (
            self.rows.where(self.may_be_cut & (F.col(SLICE) > 0))
            .groupBy(*self.keys, SLICE)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                slice_key.alias("_for"),
                *(value.alias(name) for name, value in carried.items()),
            )
        )
        return df.join(
            F.broadcast(carry_values), slice_key == F.col("_for"), "left"
        ).drop("_for")


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    group_cols: list[str],
    state_cols: list[str],
    measures: dict[str, Column],
) -> DataFrame:
    """Merge each partial run into the previous one if that has the same state and a null ``run_next``."""
    window = Window.partitionBy(*group_cols).orderBy("run_first")
    continues_run = F.lag(F.col("run_next").isNull()).over(window)
    for column in state_cols:
        continues_run &= F.lag(column).over(window).eqNullSafe(F.col(column))
    flagged = partial_runs.withColumns(
        {
            "_starts": F.when(continues_run, 0).otherwise(1),
            "_next": F.coalesce("run_next", F.lead("run_first").over(window)),
        }
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.withColumn("_run", F.sum("_starts").over(cumulative_window))
        .groupBy(*group_cols, "_run", *state_cols)
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            F.max_by("_next", "run_last").alias("run_next"),
            F.sum("run_rows").alias("run_rows"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
    )
