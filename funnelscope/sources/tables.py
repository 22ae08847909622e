"""Declared schemas of the input tables and a checked reader.

Every input is returned with its declared columns and types.  ``read_table``
compares the stored columns with the required ones and refuses to run when one
is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "assortment": _schema(
        ("item_id", _S), ("business_group", _S), ("department", _S),
        ("group_code", _S), ("group_name", _S), ("season", _S), ("brand", _S),
        ("buyer", _S), ("collection", _S)),
    "item_barcode": _schema(("item_id", _S), ("dim_id", _S), ("company", _S)),
    "item_dim": _schema(("dim_id", _S), ("size_id", _S), ("company", _S)),
    "item_master": _schema(("item_id", _S), ("company", _S), ("item_kind", _S)),
    "group_owner": _schema(("group_code", _S), ("brand", _S), ("manager_name", _S)),
    "listing": _schema(("item_id", _S), ("listing_id", _L)),
    "stock_daily": _schema(("dt", _D), ("item_id", _S), ("size_id", _S), ("qty", _L)),
    "funnel_daily": _schema(
        ("dt", _D), ("listing_id", _L), ("impressions", _L), ("clicks", _L),
        ("orders", _L), ("order_amount", _MONEY), ("cart_adds", _L),
        ("buyouts", _L), ("avg_price", _L), ("loaded_at", _TS)),
    "manager_map": _schema(("row_no", _L), ("group_label", _S), ("manager", _S)),
    "card_pages": _schema(
        ("page_no", _L), ("fetched_at", _TS), ("http_status", _I), ("body", _S)),
    "id_requests": _schema(("line_no", _L), ("text", _S)),
    "sales_ledger": _schema(
        ("line_id", _L), ("item_id", _S), ("doc_type", _S), ("reason", _S),
        ("sale_date", _D), ("qty", _L), ("retail_price", _MONEY),
        ("discounted_price", _MONEY), ("commission_pct", T.DecimalType(5, 2))),
    "settlement_ops": _schema(
        ("operation_id", _L), ("posting_number", _S), ("operation_type", _S),
        ("operation_date", _D), ("accruals", _MONEY), ("sale_commission", _MONEY),
        ("amount", _MONEY)),
    "sales_detail": _schema(
        ("detail_id", _L), ("sale_date", _D), ("doc_type", _S), ("item_id", _S),
        ("office_name", _S), ("quantity", _L), ("retail_price", _MONEY), ("payout", _MONEY),
        ("delivery_cost", _MONEY), ("unit_cost", _MONEY), ("vat_rate", T.DecimalType(4, 2))),
    "cost_extracts": _schema(
        ("extract_date", _D), ("item_id", _S), ("partner", _S), ("cost_date", _D),
        ("cost_gross", _MONEY), ("cost_net", _MONEY)),
}

#: Columns a job cannot do without; the optional ones may be absent.
REQUIRED: dict[str, tuple[str, ...]] = {
    "assortment": ("item_id", "business_group", "department", "group_code",
                   "group_name", "season", "brand", "buyer", "collection"),
    "item_barcode": ("item_id", "dim_id", "company"),
    "item_dim": ("dim_id", "size_id", "company"),
    "item_master": ("item_id", "company", "item_kind"),
    "group_owner": ("group_code", "brand", "manager_name"),
    "listing": ("item_id", "listing_id"),
    "stock_daily": ("dt", "item_id", "size_id", "qty"),
    "funnel_daily": ("dt", "listing_id", "impressions", "clicks", "orders"),
    "manager_map": ("row_no", "group_label", "manager"),
    "card_pages": ("page_no", "http_status", "body"),
    "id_requests": ("line_no", "text"),
    "sales_ledger": ("line_id", "item_id", "doc_type", "sale_date", "qty"),
    "settlement_ops": ("posting_number", "operation_type", "operation_date", "accruals",
                       "sale_commission", "amount"),
    "sales_detail": ("sale_date", "doc_type", "item_id", "quantity", "payout", "delivery_cost",
                     "unit_cost", "vat_rate"),
    "cost_extracts": ("extract_date", "item_id", "partner", "cost_date", "cost_gross", "cost_net"),
}


class MissingColumnError(ValueError):
    """A stored table lacks a column the job needs."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *,
               path: str | None = None, check: bool = True) -> DataFrame:
    """Read one input table with its declared schema.

    With ``check``, the scan is built on the stored schema, which is read once:
    a missing required column raises :class:`MissingColumnError`, a missing
    optional one is NULL, and a column of another type is cast.
    """
    location = path or table_path(root, name)
    schema = SCHEMAS[name]
    if not check:
        return spark.read.schema(schema).parquet(location)
    rows = spark.read.parquet(location)
    stored = {f.name: f.dataType for f in rows.schema.fields}
    missing = [c for c in REQUIRED[name] if c not in stored]
    if missing:
        raise MissingColumnError(
            f"table {name} at {location} lacks column(s): {', '.join(missing)}")
    return rows.select(*[
        F.lit(None).cast(f.dataType).alias(f.name) if f.name not in stored
        else F.col(f.name) if stored[f.name] == f.dataType
        else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the input tables under one root folder.

    ``Tables(spark, root).funnel_daily`` reads ``<root>/funnel_daily.parquet``
    once per instance with its declared schema; a new instance lists the
    table's files anew.
    """

    def __init__(self, spark: SparkSession, root: str,
                 paths: dict[str, str] | None = None, check: bool = True):
        self.spark = spark
        self.root = root
        self._paths = dict(paths or {})
        self._check = check
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            location = self._paths.get(name) or table_path(self.root, name)
            self._cache[name] = read_table(self.spark, self.root, name, path=location,
                                           check=self._check)
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Tables backed by given DataFrames (a JDBC read, a Delta table, a
        test fixture) instead of Parquet files."""
        tables = cls(spark, "", check=False)
        tables._cache.update(frames)
        return tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
