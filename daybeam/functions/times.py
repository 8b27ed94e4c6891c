"""Wall-clock time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from daybeam.functions.columns import quoted
from daybeam.schema import TIME

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def hour_start(column: str = TIME) -> Column:
    """Truncate a timestamp to the hour. Unlike ``date_trunc``, this is unaffected by DST."""
    time = quoted(column)
    return expr(
        f"CAST(CAST({time} AS DATE) AS TIMESTAMP_NTZ) + hour({time}) * INTERVAL 1 HOUR"
    )


def slot_number(minutes: int, column: str = TIME) -> Column:
    """Return the index of the ``minutes``-long time slot that contains the timestamp."""
    return expr(f"({quoted(column)} - {_ORIGIN}) div INTERVAL {minutes:d} MINUTE")


def slot_start(slot_index: Column, minutes: int) -> Column:
    """Return the start timestamp of the slot with the given index."""
    return expr(_ORIGIN) + slot_index * expr(f"INTERVAL {minutes:d} MINUTE")


def parse_time(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null for invalid input."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
