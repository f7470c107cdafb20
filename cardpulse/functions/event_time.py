"""Parsing of the contract's event time: a whole UTC second with a Z suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: 4-digit year, 1-2 digit other fields, T and Z in either
# case, nothing before or after (no fraction, no offset, no space).
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}[Zz]\z"
EVENT_TIME_FORMAT = "yyyy-M-d'T'H:m:s'Z'"


def parse_event_time(text: Column) -> Column:
    """UTC timestamp of an event-time string, or null when it is not a real
    calendar second (30 February, hour 24 and second 60 are refused).

    Needs the session time zone to be UTC (see ``cardpulse.session``).
    """
    return F.when(
        text.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.upper(text), F.lit(EVENT_TIME_FORMAT)),
    )
