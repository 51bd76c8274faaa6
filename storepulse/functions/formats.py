"""Text forms of instants and of trend windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def utc_text(ts: Column) -> Column:
    """An instant as whole seconds in UTC, e.g. 2025-06-01T10:00:05Z, whatever the session time zone.

    Built from the number of seconds since 1970: no local time is involved,
    which may lack an hour or have one twice.
    """
    seconds = F.floor(F.unix_micros(ts) / 1_000_000)
    of_day = F.pmod(seconds, F.lit(86_400))
    clock = (F.floor(of_day / 3600), F.floor(of_day / 60) % 60, of_day % 60)
    date = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int")).cast("string")
    return F.concat(date, F.lit("T"), F.concat_ws(":", *[F.lpad(x.cast("string"), 2, "0") for x in clock]), F.lit("Z"))


def trend_json() -> Column:
    """Compact JSON of a window count: product_id, count, window_start, window_end."""
    return F.to_json(
        F.struct(
            F.col("product_id").alias("product_id"),
            F.col("count").alias("count"),
            utc_text(F.col("window_start")).alias("window_start"),
            utc_text(F.col("window_end")).alias("window_end"),
        ),
        {"ignoreNullFields": "false"},
    )
