"""Text formats of the outputs: window bounds, alert ids and reject reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SECOND = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# Reason codes of rejected records.
JSON_INVALID = "json_invalido"
CONTRACT_INVALID = "contrato_invalido"
EVENT_TIME_INVALID = "event_time_invalido"
TOO_LATE = "descartado_por_tardio"
REASON_CODES = (JSON_INVALID, CONTRACT_INVALID, EVENT_TIME_INVALID, TOO_LATE)
# Reason reported for a rejected record that carries none.
NO_REASON = "sin_motivo"

# Alert rule names.
HIGH_FREQUENCY = "HIGH_FREQUENCY"
HIGH_AMOUNT = "HIGH_AMOUNT"
MULTI_COUNTRY = "MULTI_COUNTRY"
MULTI_MERCHANT = "MULTI_MERCHANT"
ALERT_TYPES = (HIGH_FREQUENCY, HIGH_AMOUNT, MULTI_COUNTRY, MULTI_MERCHANT)


def iso_second(ts: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' of a UTC timestamp."""
    return F.date_format(ts, ISO_SECOND)


def alert_id(card: Column, window_start: Column, window_end: Column, alert_type: Column) -> Column:
    """Stable alert id card|window_start|window_end|alert_type."""
    return F.concat_ws("|", card, window_start, window_end, alert_type)


def too_late_reason(lag_seconds: Column, window_seconds: int, lateness_seconds: int) -> Column:
    """Reason text of a row rejected by the lateness gate."""
    limit = window_seconds + lateness_seconds
    return F.format_string(
        f"{TOO_LATE}: atraso=%ds respecto del ultimo event_time visto de la tarjeta "
        f"> limite={limit}s (ventana={window_seconds}s + allowed_lateness={lateness_seconds}s)",
        lag_seconds,
    )
