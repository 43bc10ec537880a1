"""Delivery configuration."""

import math
from dataclasses import dataclass

# Default wave sizing: target duration when throttled, batches per sender when unthrottled.
_WAVE_SECONDS = 30
BATCHES_PER_SENDER = 1000


@dataclass(frozen=True)
class DeliveryPolicy:
    """Batching, rate limiting and retry settings.

    Attributes:
        batch_size: Records per request.
        pause_seconds: Delay after each response for a single sender. The delay scales with the
            number of senders, so the overall rate limit stays the same.
        senders: Number of concurrent sender tasks. A single sender preserves file order, which
            determines the outcome for duplicate contacts. None sends from every task that reads
            batches, and requires ``pause_seconds`` to be zero.
        attempts: Maximum requests per batch. Each pass finishes before the next one starts.
        success_statuses: HTTP status codes that mean a batch was accepted.
        refusal_statuses: HTTP status codes for invalid records, as opposed to service or
            authentication errors.
        wave_batches: Batches per wave, whose outcomes are checkpointed and logged together. Limits
            how much is resent after a crash, at the cost of one Spark job per wave. None derives
            the size from the rate limit.
    """

    batch_size: int = 50
    pause_seconds: float = 0.5
    senders: int | None = 1
    attempts: int = 2
    success_statuses: frozenset[int] = frozenset({201})
    refusal_statuses: frozenset[int] = frozenset({400, 409, 413, 422})
    wave_batches: int | None = None

    def __post_init__(self):
        for name in ("batch_size", "senders", "attempts", "wave_batches"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")
        if self.pause_seconds < 0:
            raise ValueError(
                f"pause_seconds must not be negative, not {self.pause_seconds}"
            )
        if self.pause_seconds and self.senders is None:
            raise ValueError("a pause can only be shared by a fixed number of senders")

    def wave_size(self, cores: int) -> int:
        """Return the number of batches per wave for the given cluster core count."""
        if self.wave_batches:
            return self.wave_batches
        senders = self.senders or cores
        throttled_size = (
            math.ceil(_WAVE_SECONDS / self.pause_seconds)
            if self.pause_seconds
            else math.inf
        )
        return max(senders, min(throttled_size, senders * BATCHES_PER_SENDER))


# For endpoints without a rate limit: send as fast as the cluster can.
UNTHROTTLED = DeliveryPolicy(pause_seconds=0, senders=None)
