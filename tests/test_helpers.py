"""Settings merging and the distributed numbering helper."""

from __future__ import annotations

import datetime as dt

from funnelscope.operators.ranking import positions
from funnelscope.params import merge_settings


def test_settings_fall_back_to_defaults():
    p = merge_settings({"period_days": 14, "min_shows": "many", "offset_days": True,
                        "filters": {"brand": ["A", "B"], "season": "SS25", "unknown": ["x"]},
                        "extra": 1, "end_date": "2025-12-28"})
    assert (p.period_days, p.min_shows, p.offset_days) == (14, 1200, 1)
    assert p.active_filters() == {"brand": ["A", "B"]}
    assert p.end == dt.date(2025, 12, 28) and p.start == dt.date(2025, 12, 15)
    assert merge_settings(None).period_days == 7
    assert merge_settings(["not", "a", "mapping"]).min_stock == 10


def test_positions_with_a_hot_group(spark):
    # Made-up keys: group "hot" holds a third of all rows.
    rows = [("hot", i) for i in range(300)] + [(f"g{i % 20}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, v long")
    got = {(r["grp"], r["v"]): r["position"]
           for r in positions(df, ["v"], groups=["grp"], num_partitions=7).collect()}
    want = {}
    for grp in {g for g, _ in rows}:
        for n, v in enumerate(sorted(v for g, v in rows if g == grp), start=1):
            want[(grp, v)] = n
    assert got == want
    ordered = positions(df, ["grp", "v"], name="n", num_partitions=5).collect()
    assert sorted(r["n"] for r in ordered) == list(range(1, len(rows) + 1))
