"""Per-caller rate limiters that ``operators.strategies`` runs on executors. Timestamps are epoch microseconds.

Each limiter tracks the earliest time it can admit another request, so binary search can skip a burst's denied requests.
"""

import math
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence


class RateLimiter(ABC):
    """Base class for limiters that allow ``limit`` requests per ``window``."""

    def __init__(self, limit: int, window: int):
        self.limit, self.window = limit, window
        self.opens = -math.inf

    def admitted(
        self, timestamps: Sequence[int], start: int, stop: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(index, release time)`` for each admitted request in the ascending ``timestamps[start:stop]``."""
        while (start := bisect_left(timestamps, self.opens, start, stop)) < stop:
            yield start, self.take(timestamps[start])
            start += 1

    @abstractmethod
    def take(self, timestamp: int) -> int:
        """Record an admitted request, update the next admission time ``opens``, and return the release time."""


class FixedWindowLimiter(RateLimiter):
    """Resets the quota at every multiple of the window length."""

    _ends, _used = -math.inf, 0

    def take(self, timestamp: int) -> int:
        if timestamp >= self._ends:
            self._ends, self._used = (
                timestamp - timestamp % self.window + self.window,
                0,
            )
        self._used += 1
        if self._used == self.limit:
            self.opens = self._ends
        return timestamp


class SlidingWindowLimiter(RateLimiter):
    """Counts each admitted request against the quota for one window length."""

    def __init__(self, limit: int, window: int):
        super().__init__(limit, window)
        self._recent = deque(maxlen=limit)

    def take(self, timestamp: int) -> int:
        self._recent.append(timestamp)
        if len(self._recent) == self.limit:
            self.opens = self._recent[0] + self.window
        return timestamp


class BucketLimiter(RateLimiter):
    """A token bucket that refills evenly over the window, and a leaky bucket that spaces out the same requests.

    Both derive from the time at which the bucket is full again, which is scaled by ``limit`` to keep it an integer.
    """

    _full = -math.inf

    def take(self, timestamp: int) -> int:
        scaled_release_time = max(self._full, timestamp * self.limit)
        self._full = scaled_release_time + self.window
        self.opens = -((self.window * (self.limit - 1) - self._full) // self.limit)
        return -(-scaled_release_time // self.limit)
