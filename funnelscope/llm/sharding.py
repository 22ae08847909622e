"""Shards cut along a Hilbert curve through the metadata of the rows.

Every metadata column is quantised into cells that hold about equal numbers of
rows, and rows are sorted by the place of their cell on a Hilbert curve.  Cells
near each other on the curve are near in every column, so a shard spans a small
range of each, and a filter on any of the columns can skip most shards.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Bits per column: 32 cells each.
BITS = 5


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def hilbert_index(cells: Sequence[Column], bits: int = BITS) -> Column:
    """The place of a cell on the Hilbert curve through all cells.

    ``cells`` are its numbers along every axis, from 0 to 2^bits - 1.  Places run
    from 0 to 2^(axes * bits) - 1, and neighbouring places are neighbouring cells.
    This is Skilling's method: undo the turns of each level from the top, then
    read the Gray code of the bits.
    """
    axes = len(cells)
    one = F.lit(1).cast("bigint")
    power = lambda level: F.call_function("shiftleft", one, level.cast("int"))
    levels = F.sequence(F.lit(bits - 1), F.lit(1), F.lit(-1)) if bits > 1 else F.array().cast("array<int>")
    turns = F.flatten(F.transform(levels, lambda level: F.transform(
        F.sequence(F.lit(0), F.lit(axes - 1)), lambda axis: F.struct(power(level).alias("bit"), axis.alias("axis")))))

    def turn(x: Column, at: Column) -> Column:
        low, own = at["bit"] - 1, F.get(x, at["axis"])
        swapped = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(at["bit"]) != 0
        return F.transform(x, lambda value, i: value.bitwiseXOR(
            F.when(is_set, F.when(i == 0, low).otherwise(0))
            .when((i == 0) | (i == at["axis"]), swapped).otherwise(0)))

    def place(x: Column) -> Column:
        gray = F.transform(x, lambda _, i: F.aggregate(
            F.slice(x, F.lit(1), i + 1), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b)))
        return _let(gray, lambda g: _let(
            F.aggregate(levels, F.lit(0).cast("bigint"), lambda flips, level: flips.bitwiseXOR(
                F.when(F.get(g, F.lit(axes - 1)).bitwiseAND(power(level)) != 0, power(level) - 1).otherwise(0))),
            lambda flips: F.aggregate(
                F.sequence(F.lit(bits - 1), F.lit(0), F.lit(-1)), F.lit(0).cast("bigint"), lambda index, level: F.aggregate(
                    g, index, lambda sum_, value: sum_ * 2 + F.when(
                        value.bitwiseXOR(flips).bitwiseAND(power(level)) != 0, 1).otherwise(0)))))

    start = F.array(*[c.cast("bigint") for c in cells])
    return _let(F.aggregate(turns, start, turn), place)


def running_totals(rows: DataFrame, order: Sequence[str], **amounts: Column) -> DataFrame:
    """``rows`` with the sums of ``amounts`` over all rows before each, in ``order``.

    Rows are dealt to partitions by range; each partition sums its own, and one
    row per partition carries the totals on.  Rows equal in ``order`` follow each
    other in any order.
    """
    dealt = materialize(rows.withColumns(amounts).repartitionByRange(*order)
                        .withColumn("_part", F.spark_partition_id()), "in-order")
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    before = lambda name, window: F.coalesce(F.sum(name).over(earlier(window)), F.lit(0))
    parts = dealt.groupBy("_part").agg(*[F.sum(name).alias(name) for name in amounts])
    parts = parts.select("_part", *[before(name, Window.orderBy("_part")).alias(f"_{name}") for name in amounts])
    own = Window.partitionBy("_part").orderBy(*order)
    return (dealt.withColumns({name: before(name, own) for name in amounts}).join(parts, "_part")
            .withColumns({name: (F.col(name) + F.col(f"_{name}")).cast("bigint") for name in amounts})
            .drop("_part", *[f"_{name}" for name in amounts]))


def _cell(rows: DataFrame, column: str, bits: int) -> Column:
    """The cell of a column's value: cells hold about equal numbers of rows, equal
    values share one, and NULL is in the first."""
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    placed = running_totals(values, ["value"], before=F.col("n"))
    total = values.agg(F.sum("n")).first()[0] or 0
    # The lowest value of each cell: at most 2^bits values come back.
    edges = placed.groupBy(F.floor(F.col("before") * 2**bits / F.lit(max(total, 1))).alias("cell")).agg(
        F.min("value").alias("value")).collect()
    kind = rows.schema[column].dataType
    reached = [F.when(F.col(column) >= F.lit(e.value).cast(kind), e.cell) for e in edges]
    return F.coalesce(F.array_max(F.array(*reached)), F.lit(0)) if reached else F.lit(0)


def shard_rows(rows: DataFrame, by: Sequence[str], *, shards: int = 16, weight: Column | None = None,
               bits: int = BITS) -> DataFrame:
    """``rows`` with ``shard``, 0 to shards - 1, and ``slot``, 0 and up in each shard.

    Rows are sorted along the Hilbert curve through the columns ``by`` and cut into
    runs.  Without ``weight``, the row counts of shards are at most one apart;
    with it, each shard has its part of the total weight, give or take one row.
    Rows of one cell are sorted by the columns themselves, so a cell with very
    many rows is cut like any other.  No row is dropped, repeated rows included;
    NULLs sort first.  Columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    placed = rows.withColumn("_curve", hilbert_index([_cell(rows, c, bits) for c in by], bits)) \
        .withColumn("_tie", F.xxhash64(*rows.columns))
    weight = F.lit(1) if weight is None else weight
    cut = running_totals(placed, ["_curve", *by, "_tie"], _row=F.lit(1), _weight=weight)
    total = rows.agg(F.sum(weight)).first()[0] or 1
    cut = cut.withColumn("shard", F.least(F.expr(f"_weight * {shards} div {total}"), F.lit(shards - 1)).cast("int"))
    cut = materialize(cut, "cut")
    first = cut.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row per shard
    return cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("_row") - F.col("_first")) \
        .select(*rows.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard to a folder of its own (``shard=N``) in a new folder, its
    rows in the order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
