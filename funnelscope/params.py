"""Run parameters of the weekly report and their validation.

The report covers ``period_days`` whole days ending ``offset_days`` before
the run date (``as_of``), both ends inclusive.  An explicit ``end_date``
overrides the run date.  Thresholds gate items before classification, and
seven facet filters restrict the catalog.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Mapping, Sequence

#: The seven report filters, in the order the report and its manifest list them.
FACETS: tuple[str, ...] = ("business_group", "department", "group", "season",
                           "brand", "owner", "collection")


class ParameterError(ValueError):
    """A run parameter is out of range."""


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by the base query, the report and its satellites."""

    end_date: _dt.date | None = None
    as_of: _dt.date | None = None
    period_days: int = 7
    offset_days: int = 1
    min_stock: int = 10
    min_distrib_percent: int = 20
    min_shows: int = 1200
    company: str = "C01"
    item_kind: str = "Goods"
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    #: Column the ``owner`` filter reads: the displayed group owner, or
    #: ``"buyer"`` to filter on the catalog buyer instead.
    owner_filter_column: str = "owner"
    outlier_factor: float = 0.5
    photo_offset: int = 2
    in_stock_only: bool = False

    def __post_init__(self):
        validate(self)

    @property
    def end(self) -> _dt.date:
        if self.end_date is not None:
            return _as_date(self.end_date)
        today = _as_date(self.as_of) if self.as_of is not None else _dt.date.today()
        return today - _dt.timedelta(days=self.offset_days)

    @property
    def start(self) -> _dt.date:
        return self.end - _dt.timedelta(days=self.period_days - 1)

    @property
    def report_date(self) -> _dt.date:
        """Reports are stamped with the day after the period ends."""
        return self.end + _dt.timedelta(days=1)

    def with_end(self, end: _dt.date) -> "ReportParams":
        from dataclasses import replace
        return replace(self, end_date=end)

    def active_filters(self) -> dict[str, list[str]]:
        """Non-empty filter lists of known facets; others are ignored."""
        return {k: list(v) for k, v in self.filters.items()
                if k in FACETS and v}


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def validate(p: ReportParams) -> None:
    if not isinstance(p.period_days, int) or p.period_days < 1:
        raise ParameterError(f"period_days must be a whole number >= 1, got {p.period_days!r}")
    if not isinstance(p.offset_days, int) or p.offset_days < 0:
        raise ParameterError(f"offset_days must be a whole number >= 0, got {p.offset_days!r}")
    for name in ("min_stock", "min_distrib_percent", "min_shows"):
        value = getattr(p, name)
        if not isinstance(value, int) or value < 0:
            raise ParameterError(f"{name} must be a whole number >= 0, got {value!r}")
    if p.owner_filter_column not in ("owner", "buyer"):
        raise ParameterError("owner_filter_column must be 'owner' or 'buyer'")
    for key, values in p.filters.items():
        if isinstance(values, (str, bytes)):
            raise ParameterError(f"filter {key!r} must be a list of values")


def merge_settings(raw: Mapping | None) -> ReportParams:
    """Settings as stored by a user (JSON-like) merged over the defaults.

    Unknown keys, filters that are not lists and numbers that are not whole
    numbers are ignored, so a damaged settings file falls back to defaults.
    """
    kwargs: dict = {}
    raw = raw if isinstance(raw, Mapping) else {}
    for name in ("period_days", "offset_days", "min_stock",
                 "min_distrib_percent", "min_shows"):
        value = raw.get(name)
        if isinstance(value, int) and not isinstance(value, bool):
            kwargs[name] = value
    filters = raw.get("filters")
    if isinstance(filters, Mapping):
        kwargs["filters"] = {k: [str(v) for v in vals] for k, vals in filters.items()
                             if k in FACETS and isinstance(vals, list)}
    for name in ("end_date", "as_of"):
        if raw.get(name):
            kwargs[name] = _as_date(raw[name])
    return ReportParams(**kwargs)


def period_labels(params: ReportParams) -> dict[str, str]:
    """Labels shown with a report: the closing-stock day as dd.MM, the
    report date (period end + 1) and the period as two dd.MM.yyyy dates."""
    fmt = "%d.%m.%Y"
    return {
        "stock_label": params.end.strftime("%d.%m"),
        "report_date": params.report_date.strftime(fmt),
        "period_text": f"{params.start.strftime(fmt)} — {params.end.strftime(fmt)}",
    }
