"""Ids written in any script's decimal digits.

The translation table maps every Unicode decimal digit (category Nd) to its
ASCII value.  It is built from the ``unicodedata`` database by rule, then
applied JVM-side with ``translate``.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Maximal runs of decimal digits of any script (Java's Unicode classes).
DIGIT_RUN = r"(?U)\d+"


@functools.lru_cache(maxsize=1)
def _digit_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII value."""
    src, dst = _digit_table()
    return F.translate(c, src, dst)


def strip_leading_zeros(c: Column) -> Column:
    """'007' → '7', '000' → '0'."""
    return F.regexp_replace(c, r"^0+(?=[0-9])", "")
