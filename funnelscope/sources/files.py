"""Readers of hand-kept files: the manager sheet and free-text id lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import positions

#: Header names accepted for the sheet's key column, in priority order:
#: "retail group" and "group" in Russian, then English "retail group".
KEY_HEADERS = ("розничная группа", "группа", "retail group")
#: Header names accepted for the value column, in priority order:
#: "responsible", "full name" and "manager" in Russian, then English "manager".
VALUE_HEADERS = ("ответственный", "фио", "менеджер", "manager")


def _pick(columns: list[str], aliases: tuple[str, ...]) -> str | None:
    normal = {c.strip().lower(): c for c in reversed(columns)}
    for alias in aliases:
        if alias in normal:
            return normal[alias]
    return None


def read_manager_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export of the manager sheet as (row_no, group_label, manager).

    Key and value columns are found by the first matching header alias.  A
    sheet without either header yields no rows.  row_no counts the rows in the
    order of :func:`_numbered`.
    """
    sheet = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    key, value = _pick(sheet.columns, KEY_HEADERS), _pick(sheet.columns, VALUE_HEADERS)
    if key is None or value is None:
        return spark.createDataFrame([], "row_no long, group_label string, manager string")
    return _numbered(sheet, "row_no", group_label=F.col(f"`{key}`"), manager=F.col(f"`{value}`"))


def read_id_text(spark: SparkSession, path: str) -> DataFrame:
    """Free-form UTF-8 text files of ids as (line_no, text), in the order of
    :func:`_numbered`."""
    return _numbered(spark.read.text(path), "line_no", text=F.col("value"))


def _numbered(rows: DataFrame, name: str, **columns: Column) -> DataFrame:
    """``columns`` of rows read from files, numbered from 1 as they stand there,
    file after file by path.

    Spark deals files to tasks by size, so the order comes from each row's file,
    the place of its block in it, and its place in the block.
    """
    order = ["_file", "_block", "_row"]
    placed = rows.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), *[c.alias(n) for n, c in columns.items()])
    return positions(placed, order, name=name).select(name, *columns)
