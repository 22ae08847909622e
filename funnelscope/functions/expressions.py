"""Scalar column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  They are null-aware in the way the report
needs: a missing metric is zero, an undefined baseline is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labels of the report's gate, verdict and band columns.
LOW_STOCK = "low_stock"
LOW_IMPRESSIONS = "low_impressions"
REVIEW = "review"
NORMAL = "normal"
BAND_LOW, BAND_MID, BAND_HIGH = "low", "mid", "high"
UNKNOWN_MANAGER = "unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: str | Column) -> Column:
    """A missing metric counts as zero."""
    return F.coalesce(col(c), F.lit(0))


def group_label(code: str | Column, name: str | Column) -> Column:
    """Group code, a space and group name; NULL parts read as ''."""
    return F.concat(F.coalesce(col(code), F.lit("")), F.lit(" "),
                    F.coalesce(col(name), F.lit("")))


def pct_hundredths(num: str | Column, den: str | Column) -> Column:
    """100·num/den rounded half up to two places, as ``decimal(9,2)``.

    Computed exactly in integer arithmetic, hundredths = (20000·n + d) div 2d,
    so no intermediate rounding can move a value across a half.  A zero or
    NULL divisor gives 0.00.
    """
    n = zero_fill(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    a = n * F.lit(20000) + d
    b = d * F.lit(2)
    hundredths = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    value = F.when(d.isNull() | (d == 0), F.lit(0)).otherwise(hundredths)
    return (value.cast("decimal(38,0)") / F.lit(100)).cast("decimal(9,2)")


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """Unrounded num/den as a double; 0 when the divisor is 0 or NULL."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")),
                      F.lit(0.0))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """num/den as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def non_blank(size: str | Column) -> Column:
    """The size text when its space-trimmed value is non-empty, else NULL."""
    s = col(size)
    return F.when(F.trim(s) != "", s)


def band(x: str | Column, baseline: str | Column, factor: float = 0.5) -> Column:
    """low if x < factor·b, mid if x < b, else high; NULL if b is NULL."""
    x, b = col(x), col(baseline)
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(x < b * factor, F.lit(BAND_LOW))
            .when(x < b, F.lit(BAND_MID))
            .otherwise(F.lit(BAND_HIGH)))


def below_either(ctr: str | Column, cr: str | Column, ctr_base: str | Column,
                 cr_base: str | Column, factor: float = 0.5) -> Column:
    """review if CTR or CR is under factor × its baseline, else normal.

    NULL when either baseline is NULL (Spark's ``true OR NULL`` would hide
    an undefined baseline, so the guard is explicit).
    """
    cb, rb = col(ctr_base), col(cr_base)
    return (F.when(cb.isNull() | rb.isNull(), F.lit(None).cast("string"))
            .when((col(ctr) < cb * factor) | (col(cr) < rb * factor), F.lit(REVIEW))
            .otherwise(F.lit(NORMAL)))


def normalize_id(c: str | Column) -> Column:
    """Any id text or number → long: trimmed, '123.0' → 123; junk → NULL."""
    text = F.trim(col(c).cast("string"))
    return text.try_cast("decimal(38,6)").try_cast("bigint")


def photo_adjusted(photos: str | Column, offset: int = 2) -> Column:
    """Photo count minus the offset, never below zero."""
    return F.greatest(zero_fill(photos) - F.lit(offset), F.lit(0)).cast("int")


#: Card creation texts the report turns into a date: ISO date and time,
#: optionally a dot and 1 to 6 fraction digits, optionally a final Z.
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"


def created_on(created_at: str | Column) -> Column:
    """Card creation text → ``dd.MM.yyyy`` with no time-zone shift.

    '' stays ''; text outside :data:`CREATED_AT_PATTERN`, or naming an
    impossible date or time, is returned unchanged.
    """
    t = F.coalesce(col(created_at), F.lit(""))
    # The date is read as a date and the time only checked, so the session
    # time zone can never shift the day.
    day = F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd")).cast("date")
    time_ok = F.try_to_timestamp(F.substring(t, 1, 19),
                                 F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    formatted = F.date_format(day, "dd.MM.yyyy")
    return (F.when(t == "", F.lit(""))
            .when(t.rlike(CREATED_AT_PATTERN) & day.isNotNull() & time_ok, formatted)
            .otherwise(t))
