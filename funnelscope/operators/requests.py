"""Free-text id requests and the photo audit built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.digits import DIGIT_RUN, ascii_digits, strip_leading_zeros
from .cards import card_fields, first_cards, landed_cards
from .ranking import positions


class NoIdsError(ValueError):
    """The request text holds no id at all."""


def id_occurrences(id_requests: DataFrame) -> DataFrame:
    """(line_no, pos, listing_id) for every digit run of every line.

    A run of digits of any script is one number; it is written with ASCII
    digits and no leading zeros, so it may exceed 64 bits.
    """
    runs = id_requests.select(
        "line_no", F.posexplode(F.regexp_extract_all(
            F.coalesce(F.col("text"), F.lit("")), F.lit(DIGIT_RUN), 0)).alias("pos", "run"))
    return runs.select("line_no", "pos",
                       strip_leading_zeros(ascii_digits(F.col("run"))).alias("listing_id"))


def parse_id_list(id_requests: DataFrame, *, check: bool = True) -> DataFrame:
    """Distinct ids numbered by first occurrence: (request_order, listing_id).

    Raises :class:`NoIdsError` when ``check`` is set and no line holds an id.
    """
    first = id_occurrences(id_requests).groupBy("listing_id").agg(
        F.min(F.struct("line_no", "pos")).alias("first"))
    first = first.select("listing_id", F.col("first.line_no").alias("_line"),
                         F.col("first.pos").alias("_pos"))
    ranked = positions(first, ["_line", "_pos"], name="request_order")
    if check and ranked.isEmpty():
        raise NoIdsError("the request holds no listing id")
    return ranked.select("request_order", "listing_id")


def photo_audit(requests: DataFrame, card_pages: DataFrame) -> DataFrame:
    """Each requested id's raw photo count from its first landed card.

    status is 'found' or 'missing'; photo_count is NULL for missing ids.
    """
    # Only cards of requested ids are aggregated (a semi join first).
    wanted = card_fields(landed_cards(card_pages)).join(
        requests.select(F.col("listing_id").alias("card_key")), "card_key", "left_semi")
    first = first_cards(wanted).select(
        F.col("card_key").alias("listing_id"), F.col("photos").alias("_photos"))
    joined = requests.join(first, "listing_id", "left")
    found = F.col("_photos").isNotNull()
    return joined.select(
        "request_order", "listing_id",
        F.when(found, F.lit("found")).otherwise(F.lit("missing")).alias("status"),
        F.col("_photos").cast("int").alias("photo_count"))
