"""Date-key handling for the warehouse's yyyyMMdd integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder keys the warehouse uses for "unknown" and "open-ended" dates.
PLACEHOLDER_DATE_KEYS = (19000101, 99991231)


def parse_date_key(key: Column) -> Column:
    """A yyyyMMdd integer key as a date; null for keys that are not a real
    calendar date (0, 20230230, seven digits, ...) or are placeholders.

    Pure integer arithmetic: the key is split into year, month and day, the
    first of the month is built and the day added; a day that rolls into the
    next month is rejected. No string formatting or parsing per row.
    """
    year = (key / 10000).cast("int")
    month = ((key / 100).cast("int") % 100).cast("int")
    day = (key % 100).cast("int")
    plausible = (key >= 10000101) & (key <= 99991231) & month.between(1, 12) & (day >= 1)
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    real = plausible & (F.month(candidate) == month) & ~key.isin(*PLACEHOLDER_DATE_KEYS)
    return F.when(real, candidate).otherwise(F.lit(None).cast("date"))


def is_valid_date_key(key: Column) -> Column:
    """True when ``parse_date_key`` gives a date."""
    return parse_date_key(key).isNotNull()
