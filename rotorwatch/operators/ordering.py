"""Row numbering and running aggregates that stay parallel on skewed keys.

A window partitioned by turbine sends all of a turbine's rows to one task. This module uses a
small sample to detect hot keys and splits them into range slices; other keys are not split.
The slice boundaries (`cuts`) are fixed in the plan before execution, so a recomputed task sees
the same rows. They affect only load balancing, never the result.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from rotorwatch.cluster import materialize

SLICE_ROWS_SETTING = "spark.rotorwatch.sliceRows"
# Target number of slices per core. A key is split only if it exceeds one core's share of rows.
SLICES_PER_CORE = 4
MIN_SLICE_ROWS = 32
MAX_SLICE_ROWS = 2_000_000
# Beyond this count, the slice size grows instead. This bounds the sample, the collected
# boundaries and the broadcast per-slice totals regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

_SLICE = "_slice"
_TASK = "_task"
_KEY = "_key"
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

Span = Literal["before", "through", "after"]


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum over a key's rows before, up to and including, or after the current row."""

    kind: Literal["sum", "max"]
    value: Column
    span: Span = "through"

    @classmethod
    def rank(cls) -> RunningAggregate:
        """Return an aggregate that counts preceding rows, giving a zero-based row number."""
        return cls("sum", lit(1), "before")

    def aggregate(self, value: Column) -> Column:
        """Apply the aggregate function to `value`."""
        return F.sum(value) if self.kind == "sum" else F.max(value)

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates. If all are null, the sum is 0 and the maximum is null."""
        if self.kind == "sum":
            first, *rest = [coalesce(partial, lit(0)) for partial in partials]
            return sum(rest, first)
        return greatest(*partials) if len(partials) > 1 else partials[0]


@dataclass(frozen=True)
class SlicedOrder:
    """An ascending per-key sort order, with hot keys split into range slices.

    `order` must be unique within a key: tied rows share a slice and their order is undefined.
    Without keys, the ordering is global. `cuts` holds the slice boundaries in ascending order,
    each a JSON-encoded `cut_type` struct of the key hash and the `order` values starting a slice.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...]
    cut_type: StructType
    rows: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedOrder:
        """Sample slice boundaries from `df`.

        Any cheaper DataFrame with a similar distribution of keys and order values also works.
        """
        sort_keys = df.selectExpr(f"{_key_hash(keys)} AS {_KEY}", *order)
        row_count = sort_keys.count()
        return cls(
            tuple(keys),
            tuple(order),
            _sample_slice_boundaries(sort_keys, row_count),
            sort_keys.schema,
            row_count,
        )

    def is_hot(self) -> Column:
        """Return a predicate matching rows whose key is split into slices."""
        return expr(
            f"{_key_hash(self.keys)} IN ({', '.join(map(str, self._cuts_per_key()))})"
        )

    def most_slices(self) -> int:
        """Return the maximum number of slices for any key."""
        return max(self._cuts_per_key().values(), default=0) + 1

    def has_large_ties(self) -> bool:
        """Return whether rows tied on keys and order fill a slice. Such rows cannot be split."""
        return len(set(self.cuts)) < len(self.cuts)

    def staged(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive `df` if any key is split, as `running` then reads it twice."""
        return materialize(df) if self.cuts else df

    def running(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates to `df`.

        The window is evaluated per slice. Totals for a key's other slices are aggregated
        separately and merged in with a broadcast join, so `df` is shuffled once.
        """
        sliced = self._sliced(df)
        windows = {
            span: _window_spec([*self.keys, _SLICE, _TASK], self.order, span)
            for span in {agg.span for agg in columns.values()}
        }
        windowed = self._dealt_out(sliced).withColumns(
            {
                f"_own_{name}": agg.aggregate(agg.value).over(windows[agg.span])
                for name, agg in columns.items()
            }
        )
        prefixes = ["_own_"]
        if self.cuts:
            windowed = self._with_other_slices(windowed, sliced, columns)
            prefixes.append("_other_")
        return windowed.select(
            *df.columns,
            *[
                agg.combine(*[col(prefix + name) for prefix in prefixes]).alias(name)
                for name, agg in columns.items()
            ],
        )

    def _with_other_slices(
        self,
        windowed: DataFrame,
        sliced: DataFrame,
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        slice_keys = [*self.keys, _SLICE]
        slice_totals = (
            sliced.filter(self.is_hot())
            .groupBy(*slice_keys)
            .agg(
                *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
            )
        )
        # `slice_totals` has only one row per slice. Without keys, partition by a constant to
        # avoid Spark's warning about an unpartitioned window.
        partition_by = self.keys or [col(_SLICE) < 0]
        other_totals = slice_totals.select(
            *[col(name).alias(f"_at{name}") for name in slice_keys],
            *[
                agg.aggregate(col(name))
                .over(
                    _window_spec(
                        partition_by,
                        [_SLICE],
                        "after" if agg.span == "after" else "before",
                    )
                )
                .alias(f"_other_{name}")
                for name, agg in columns.items()
            ],
        )
        join_condition = [
            col(name).eqNullSafe(col(f"_at{name}")) for name in slice_keys
        ]
        return windowed.join(broadcast(other_totals), join_condition, "left")

    def _cuts_per_key(self) -> Counter[int]:
        return Counter(json.loads(boundary)[_KEY] for boundary in self.cuts)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before the row.

        The binary search is unrolled into one column per step so that Spark can generate code
        for it; a loop over an array would be interpreted.
        """
        sort_key = expr(
            f"struct({_key_hash(self.keys)} AS {_KEY}, {', '.join(self.order)})"
        )
        df = df.withColumn(_SLICE, lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = f"[{','.join(self.cuts[2**bit - 1 :: 2 * 2**bit])}]"
            boundaries = from_json(
                lit(midpoints_json), ArrayType(self.cut_type), _JSON_TIMESTAMP_OPTIONS
            )
            in_upper_half = when(get(boundaries, _SLICE) <= sort_key, 1).otherwise(0)
            df = df.withColumn(_SLICE, expr(f"2 * {_SLICE}") + in_upper_half)
        return df

    def _dealt_out(self, sliced: DataFrame) -> DataFrame:
        """Assign hot-key slices to partitions round-robin, as hashing would spread them unevenly."""
        if not self.cuts:
            return sliced.withColumn(_TASK, lit(0))
        shuffle_partitions = int(
            sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_slices = math.ceil(
            self.rows / _rows_per_slice(sliced.sparkSession, self.rows)
        )
        num_partitions = min(
            max(shuffle_partitions, self.rows // MAX_SLICE_ROWS), num_slices
        )
        partition_key = when(self.is_hot(), col(_SLICE)).otherwise(
            expr(_key_hash(self.keys))
        )
        with_partition_id = sliced.withColumn(
            _TASK, pmod(partition_key, lit(num_partitions)).cast("int")
        )
        return with_partition_id.repartitionById(num_partitions, _TASK)


def number_rows(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number sorted by `order`, per key or globally if `keys` is empty."""
    return SlicedOrder.of(df, keys, order).running(
        df, **{name: RunningAggregate.rank()}
    )


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL for a null-safe hash of `keys`. A collision only adds a harmless boundary."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _window_spec(
    group: Sequence[str | Column], order: Sequence[str], span: Span
) -> WindowSpec:
    # Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time, so "after" is implemented
    # as "before" with the sort order reversed.
    direction = desc if span == "after" else asc
    return (
        Window.partitionBy(*group)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if span == "through" else -1)
    )


def _rows_per_slice(spark: SparkSession, rows: int) -> int:
    target_rows = rows // (SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    default = min(max(target_rows, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default))),
        math.ceil(rows / MAX_SLICES),
    )


def _sample_slice_boundaries(sort_keys: DataFrame, rows: int) -> tuple[str, ...]:
    """Sample one boundary per slice of each hot key and return them as JSON, in sort order."""
    slice_rows = _rows_per_slice(sort_keys.sparkSession, rows)
    if rows <= slice_rows * SLICES_PER_CORE:
        return ()
    step = min(SAMPLES_PER_SLICE, slice_rows)
    boundaries = (
        sort_keys.sample(step / slice_rows, seed=0)
        .groupBy(_KEY)
        .agg(sort_array(collect_list(struct("*"))).alias("sampled"))
        .filter(size("sampled") > step * SLICES_PER_CORE)
        .select(posexplode("sampled").alias("rank", "point"))
        .filter((col("rank") + 1) % step == 0)
        .select(
            f"point.{_KEY}",
            "rank",
            to_json("point", _JSON_TIMESTAMP_OPTIONS).alias("cut"),
        )
    )
    return tuple(row.cut for row in sorted(boundaries.collect()))
