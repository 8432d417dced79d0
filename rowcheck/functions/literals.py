"""Literals that keep their exact meaning on any cluster."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, free of any session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def typed_literal(value, type_name: str) -> Column:
    """A literal of the given Spark SQL type; timestamps stay zone-free."""
    if isinstance(value, dt.datetime) and type_name in ("timestamp_ntz", "timestamp"):
        return ntz_literal(value).cast(type_name)
    return F.lit(value).cast(type_name)
