"""cardpulse: card-payment monitoring on Apache Spark.

Validates raw payment messages against contract 1.0, routes invalid and
overly late records to a dead-letter output, removes retried payments,
summarises each card's activity in 60-second event-time windows and raises
updatable alerts. The same operators run in batch (bounded mode) and in
Structured Streaming (live mode).
"""

from cardpulse.policy import Policy

__all__ = ["Policy"]
