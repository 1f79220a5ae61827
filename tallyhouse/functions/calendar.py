"""Date arithmetic on timezone-naive timestamps.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, where a daylight-saving
gap can shift a value. These expressions avoid that conversion.
"""

from __future__ import annotations

SECONDS_PER_DAY = 86_400


def day_of(timestamp: str) -> str:
    """Return SQL for the date of a timestamp."""
    return f"CAST({timestamp} AS DATE)"


def month_of(timestamp: str) -> str:
    """Return SQL for the first day of a timestamp's month."""
    return f"trunc({day_of(timestamp)}, 'MONTH')"


def month_index(timestamp: str) -> str:
    """Return SQL for an index that increases by one each calendar month."""
    return f"(12 * year({day_of(timestamp)}) + month({day_of(timestamp)}) - 1)"


def month_label(timestamp: str) -> str:
    """Return SQL that formats a timestamp as ``yyyy-MM``."""
    return f"substring_index(CAST({day_of(timestamp)} AS STRING), '-', 2)"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time in whole seconds."""
    return f"CAST({end} - {start} AS BIGINT)"


def days_between(start: str, end: str) -> str:
    """Return SQL for the elapsed time in fractional days."""
    return f"({seconds_between(start, end)} / {SECONDS_PER_DAY})"
