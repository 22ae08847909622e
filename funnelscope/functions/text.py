"""Text normalisation for hand-kept keys.

Spark has no Unicode normalisation function, so NFC runs in one vectorised
pandas UDF.  It is only ever applied to *distinct* keys (group labels of a
report, rows of a hand-kept sheet), never to fact rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters Python's ``str.strip()`` removes: ASCII controls \t \n \v \f \r
#: and \x1c-\x1f, the space, NEL, no-break space, ogham space, the en/em
#: space block, line and paragraph separators, narrow no-break space,
#: medium mathematical space and the ideographic space.
WHITESPACE_CLASS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
                    "\\u2028\\u2029\\u202F\\u205F\\u3000]")


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces
    included (JVM-side regular expression)."""
    column = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(column, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def _normalize_key(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


# Ship this module's functions to the Python workers by value, so the
# executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _normalize_keys(values: pd.Series) -> pd.Series:
    return values.map(_normalize_key, na_action="ignore")


#: Strip, Unicode NFC and lower-case: the lookup key of a group label.  The
#: function is pure, but it is flagged non-deterministic so that the
#: optimizer never copies it into pushed-down filters (such as the not-null
#: filter a join infers), which would run the Python worker twice per row.
normalize_key = _normalize_keys.asNondeterministic()
