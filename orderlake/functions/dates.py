"""Python dates as constants in a plan."""

from __future__ import annotations

import datetime


def date_sql(day: datetime.date | None) -> str:
    """A SQL literal. ``F.lit`` fails on years before 1000, which a typo in an export can bring."""
    return f"DATE '{day.isoformat()}'" if day else "date(NULL)"
