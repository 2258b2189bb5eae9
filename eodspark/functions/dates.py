"""Date conversions between the vendor's ``yyyyMMdd`` strings and ``DATE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(c) -> Column:
    """Strict ``yyyyMMdd`` parse: eight digits forming a real date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def format_yyyymmdd(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyyMMdd")
