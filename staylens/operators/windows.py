"""Skew-aware window operations: group totals, running totals, lag and lead.

A window function sorts each group in one task, which fails once a group is a third of the table, so
only non-skewed groups use a plain window. Skewed groups are split into evenly sized range
partitions (slices), each with its own window. One aggregate row per group and slice carries state
across slice boundaries. The number of slices and of skewed groups is bounded by the shuffle
partition count, so these aggregates can be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, union_by_name
from staylens.operators.skew import split_skewed_groups
from staylens.sources.scratch import materialise

_SLICE = "_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class SortedGroups:
    """Chainable window operations over groups sorted by `order`, ascending with nulls first.

    Rows that tie on `order` are ordered arbitrarily and cannot be split across tasks.
    """

    whole: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Range-partition skewed groups. `df` is read repeatedly; materialise it if expensive."""
        non_skewed, skewed = split_skewed_groups(df, keys)
        if skewed is None:
            return cls(non_skewed, None, keys, order)
        # Range boundaries are randomly sampled, so materialise to keep them stable on task retry.
        partitioned = skewed.repartitionByRange(*keys, *order)
        return cls(
            non_skewed,
            materialise(partitioned.withColumn(_SLICE, F.spark_partition_id())),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        """Return the result as a single DataFrame."""
        return (
            self.whole
            if self.sliced is None
            else union_by_name(self.whole, self.sliced.drop(_SLICE))
        )

    def where(self, condition: Column) -> Self:
        """Filter rows by `condition`. Subsequent operations see only the matching rows."""
        return self._step(
            self.whole.where(condition), lambda: self.sliced.where(condition)
        )

    def with_total(self, name: str, amount: Column) -> Self:
        """Add a column with the sum of `amount` over the whole group."""

        def compute_sliced() -> DataFrame:
            totals = self.sliced.groupBy(*self.keys).agg(F.sum(amount).alias(name))
            return join_lookup(self.sliced, F.broadcast(totals), self.keys)

        group_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return self._step(
            self.whole.withColumn(name, F.sum(amount).over(group_window)),
            compute_sliced,
        )

    def with_running_totals(self, amounts: Mapping[str, Column]) -> Self:
        """Add the cumulative sum of each amount within the group, including the current row."""

        def cumulative_sums(window: WindowSpec) -> dict[str, Column]:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: F.zeroifnull(F.sum(amounts[name]).over(frame)) for name in amounts
            }

        def compute_sliced() -> DataFrame:
            preceding_slices = self._across_slices().rowsBetween(
                Window.unboundedPreceding, -1
            )
            with_offsets = self._with_carry(
                [F.sum(amount).alias(name) for name, amount in amounts.items()],
                F.struct(
                    *(
                        F.sum(name).over(preceding_slices).alias(name)
                        for name in amounts
                    )
                ),
            )
            local_sums = cumulative_sums(self._window(_SLICE))
            totals = {
                name: local_sums[name] + F.zeroifnull(f"{_CARRY}.{name}")
                for name in amounts
            }
            return with_offsets.withColumns(totals).drop(_CARRY)

        return self._step(
            self.whole.withColumns(cumulative_sums(self._window())), compute_sliced
        )

    def with_previous(self, name: str, value: Column) -> Self:
        """Add `value` from the previous row in the group (lag), or null for the first row."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> Self:
        """Add `value` from the next row in the group (lead), or null for the last row."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    def _with_neighbour(
        self, name: str, value: Column, shift: Callable, boundary_agg: Callable
    ) -> Self:
        def compute_sliced() -> DataFrame:
            # Wrap in a struct to distinguish a null value from a missing neighbouring row.
            wrapped = F.struct(value.alias("value"))
            with_boundaries = self._with_carry(
                [boundary_agg(wrapped, F.struct(*self.order)).alias("edge")],
                shift("edge").over(self._across_slices()),
            )
            neighbour = F.coalesce(shift(wrapped).over(self._window(_SLICE)), _CARRY)
            return with_boundaries.withColumn(name, neighbour["value"]).drop(_CARRY)

        return self._step(
            self.whole.withColumn(name, shift(value).over(self._window())),
            compute_sliced,
        )

    def _step(
        self, non_skewed: DataFrame, compute_sliced: Callable[[], DataFrame]
    ) -> Self:
        return replace(
            self,
            whole=non_skewed,
            sliced=None if self.sliced is None else compute_sliced(),
        )

    def _with_carry(
        self, aggregates: Sequence[Column], carry_expr: Column
    ) -> DataFrame:
        slice_keys = [_SLICE, *self.keys]
        slice_aggregates = self.sliced.groupBy(*slice_keys).agg(*aggregates)
        carry_values = slice_aggregates.select(*slice_keys, carry_expr.alias(_CARRY))
        return join_lookup(self.sliced, F.broadcast(carry_values), slice_keys, "left")

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*extra_keys, *self.keys).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)
