"""The command line writes the dated report set."""

from __future__ import annotations

import json

from funnelscope.cli import main


def test_report_command(spark, sf0001, tmp_path):
    settings = tmp_path / "settings.json"
    settings.write_text(json.dumps({"min_shows": 1000, "filters": {"season": "not a list"},
                                    "unknown": 1}), encoding="utf-8")
    out = tmp_path / "weekly"
    assert main(["report", "--tables", sf0001, "--out", str(out),
                 "--settings", str(settings), "--write-base"]) == 0
    assert {p.name for p in out.iterdir()} >= {"report", "totals", "manifest", "card_cache", "base"}
    manifest = spark.read.parquet(str(out / "manifest")).collect()
    assert {r["min_shows"] for r in manifest} == {1000}
    assert {r["shown"] for r in manifest} == {"all"}


def test_backfill_command_resumes(spark, sf0001, tmp_path, capsys):
    out = tmp_path / "weekly"
    args = ["backfill", "--tables", sf0001, "--out", str(out),
            "--first", "2025-12-14", "--last", "2025-12-28"]
    assert main(args) == 0
    assert "2025-12-29" in capsys.readouterr().out
    assert main(args) == 0
    assert "none" in capsys.readouterr().out
    dates = {r[0].isoformat() for r in spark.read.parquet(str(out)).select("report_date").distinct().collect()}
    assert dates == {"2025-12-15", "2025-12-22", "2025-12-29"}
