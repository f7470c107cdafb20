"""Run parameters of the monitoring job, with the defaults of the fixed rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Window, lateness, gate, dedup and alert-rule parameters.

    All durations are whole seconds. The defaults reproduce the fixed rules:
    60 s tumbling windows kept open 120 s past their end, a per-card clock
    that moves at most 300 s per event and rejects rows lagging it by more
    than window + lateness (180 s), idle cards forgotten after an hour,
    event ids remembered for 600 s, and the four alert thresholds.
    """

    window_seconds: int = 60
    allowed_lateness_seconds: int = 120
    max_forward_step_seconds: int = 300
    card_ttl_seconds: int = 3600
    dedup_horizon_seconds: int = 600
    min_count: int = 6
    amount_above: int = 5_000_000
    min_countries: int = 2
    min_merchants: int = 4
    # Arrival-time span of one slice of a card's stream in the split gate;
    # slices of one card are processed in parallel, so a hot card never
    # lands in a single task.
    gate_slice_seconds: int = 60
    # A card with no more payments than this is folded whole, in one slice.
    quiet_card_rows: int = 20_000

    @property
    def too_late_limit_seconds(self) -> int:
        """A row lagging its card's clock by more than this is too late."""
        return self.window_seconds + self.allowed_lateness_seconds


DEFAULT_POLICY = Policy()
