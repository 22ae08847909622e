"""Places on the Hilbert curve, and shards cut along it."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from funnelscope.llm import sharding


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (4, 2), (1, 3), (2, 1)])
def test_the_curve_visits_every_cell_in_single_steps(spark, axes, bits):
    cells = spark.range(2 ** (axes * bits)).select(*[
        F.shiftright("id", axis * bits).bitwiseAND(2**bits - 1).alias(f"c{axis}") for axis in range(axes)])
    at = {r.place: tuple(r)[:-1] for r in cells.withColumn(
        "place", sharding.hilbert_index([F.col(c) for c in cells.columns], bits)).collect()}
    assert sorted(at) == list(range(2 ** (axes * bits)))
    assert all(sum(abs(a - b) for a, b in zip(at[i], at[i + 1])) == 1 for i in range(len(at) - 1))


@pytest.fixture(scope="module")
def rows(spark):
    # Source 'hot' holds a third of the rows, and some rows are repeated or empty.
    table = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.hash("id") % 50)).alias("source"),
        F.pmod(F.hash("id", F.lit(1)), F.lit(1000)).alias("n_chars"), F.element_at(F.array(*map(F.lit, ["en", "de", "fr", None])),
                                                                                  F.pmod(F.hash("id", F.lit(2)), F.lit(4)) + 1).alias("lang"))
    return table.union(table.where("doc_id < 40")).withColumn("slot", F.lit("x"))


def _check(got, rows, shards):
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in rows.collect())
    return [len(slots[i]) for i in range(shards)]


def test_equal_counts_and_narrow_shards(rows, tmp_path, spark):
    sharded = sharding.shard_rows(rows, ["lang", "source", "n_chars"])
    got = sharded.collect()
    sizes = _check(got, rows, 16)
    assert max(sizes) - min(sizes) <= 1
    spans = defaultdict(list)
    for r in got:
        spans[r.shard].append(r)
    # Filters on any one of the columns skip shards by their lowest and highest values.
    for column in ("n_chars", "lang", "source"):
        held = [[r[column] for r in s if r[column] is not None] for s in spans.values()]
        read = [sum(bool(h) and min(h) <= value <= max(h) for h in held) for value in {r[column] for r in got} - {None}]
        assert sum(read) / len(read) < 0.7 * 16, column
    sharding.write_shards(sharded, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == len(got) and len(list((tmp_path / "out").glob("shard=*"))) == 16


def test_equal_weights(rows):
    got = sharding.shard_rows(rows, ["lang", "n_chars"], shards=7, weight=F.col("n_chars") + 1).collect()
    _check(got, rows, 7)
    weights = Counter()
    for r in got:
        weights[r.shard] += r.n_chars + 1
    assert max(weights.values()) - min(weights.values()) <= 2 * 1000


def test_few_and_no_rows(rows):
    assert _check(sharding.shard_rows(rows.where("doc_id BETWEEN 50 AND 52"), ["lang", "source"]).collect(),
                  rows.where("doc_id BETWEEN 50 AND 52"), 16).count(1) == 3
    assert sharding.shard_rows(rows.where("doc_id < 0"), ["lang", "source"]).count() == 0
