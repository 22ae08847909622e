"""Group → manager lookup from the hand-kept sheet.

Labels in the sheet vary in case, Unicode form and surrounding white space,
and a label may appear more than once; the row furthest down the sheet
wins.  The lookup is keyed by the normalised label, and report labels are
normalised the same way, so a report row finds its manager whichever
spelling either side uses.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import UNKNOWN_MANAGER
from ..functions.text import normalize_key, strip_unicode
from ..session import materialize
from ..sources.sinks import is_unreadable
from ..sources.tables import MissingColumnError

_log = logging.getLogger(__name__)


def mapping_from_sheet(manager_map: DataFrame) -> DataFrame:
    """(key, manager): one row per normalised label, the highest row_no wins.

    Rows with a NULL label or manager, or a label that normalises to '',
    are ignored.  The manager is stripped of outer white space, case kept.
    """
    key = normalize_key("group_label")
    rows = (manager_map.where(F.col("group_label").isNotNull()
                              & F.col("manager").isNotNull())
            # A label that normalises to '' gets a NULL key, which no report
            # label can match; filtering on the key instead would make Spark
            # evaluate the Python normaliser twice.
            .select("row_no", F.when(key != "", key).alias("key"),
                    strip_unicode("manager").alias("manager")))
    return rows.groupBy("key").agg(F.max_by("manager", "row_no").alias("manager"))


def empty_mapping(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "key string, manager string")


def load_mapping(spark: SparkSession, reader) -> DataFrame:
    """Run ``reader()`` to get the sheet; an unreadable sheet gives an empty
    lookup (every label then maps to 'unknown') instead of a failed run.

    The sheet is hand-kept and of fixed size, so it is read right away: a file
    that turns out broken only while being read is caught here too, not in the
    middle of the report.  Any other error stops the run.
    """
    try:
        sheet = reader()
        sheet.agg(*[F.count(c) for c in sheet.columns]).first()
    except Exception as exc:
        if not isinstance(exc, (MissingColumnError, OSError)) and not is_unreadable(exc):
            raise
        _log.warning("the manager sheet is unreadable, all managers are unknown: %s", exc)
        return empty_mapping(spark)
    return materialize(mapping_from_sheet(sheet), "manager-mapping")


def manager_for_labels(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """(group_label, manager) for each distinct label of ``labels``.

    Only distinct labels are normalised.  A label with no mapping row, or
    one that normalises to '', gets 'unknown'.
    """
    keyed = (labels.select("group_label").distinct()
             .withColumn("key", normalize_key("group_label")))
    joined = keyed.join(mapping, "key", "left")
    manager = F.when(F.coalesce(F.col("key"), F.lit("")) == "", F.lit(UNKNOWN_MANAGER)) \
        .otherwise(F.coalesce(F.col("manager"), F.lit(UNKNOWN_MANAGER)))
    return joined.select("group_label", manager.alias("manager"))
