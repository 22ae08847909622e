"""End-to-end plans: the base query variants, the outlier report and the
analytics built around them."""

import re as _re
from importlib import resources as _resources


def sql_text(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` kept beside the code of its query
    (in ``plans``, ``operators`` or ``streaming``).

    Each states what one query returns, over tables registered as views
    under their own names; the tests compare the Spark plan with it.
    """
    if name in _GENERATED:
        return _GENERATED[name]()
    text = None
    for package in (__name__, "funnelscope.operators", "funnelscope.streaming"):
        candidate = _resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            text = candidate.read_text(encoding="utf-8")
            break
    if text is None:
        raise FileNotFoundError(f"no statement named {name}")
    # A statement may reuse another one (or a shared list of CTEs) by name.
    for part in _re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + part + "}}", sql_text(part).strip().rstrip(";"))
    return text


def _digit_literals() -> str:
    from ..functions.digits import _digit_table
    src, dst = _digit_table()
    return "'" + src + "', '" + dst + "'"


#: Snippets built by rule rather than stored: the Unicode digit table.
_GENERATED = {"unicode_digit_table": _digit_literals}
