"""Deficit round-robin (Shreedhar and Varghese, 1995) over queues of tokens."""

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np


class DeficitRoundRobin:
    """Schedules how many tokens each queue contributes to each window.

    Every window credits each queue with its weighted share of the capacity. Unused or overspent
    credit is the queue's deficit and carries over to the next window. Credit of an exhausted queue
    is redistributed, so all windows but the last are full. A queue's first request in a window is
    for at least ``min_run`` tokens, which avoids fragmenting small queues.

    At the boundary of a window range, the served tokens and deficits depend only on the window
    index. Ranges can therefore be scheduled independently, and each starts with exactly the
    deficits that the previous range ends with.
    """

    def __init__(
        self,
        lengths: Sequence[int],
        weights: Sequence[float],
        window_size: int,
        min_run: int,
    ):
        self._lengths = np.array(lengths, np.int64)
        self._shares = np.array(weights, float) / (sum(weights) or 1)
        self._window, self._min_run = window_size, min_run
        self._tokens = sum(lengths)
        self.windows = -(-self._tokens // window_size)

    def _due(self, virtual_time: int) -> np.ndarray:
        return np.minimum(
            self._lengths, np.floor(virtual_time * self._shares + 0.5)
        ).astype(np.int64)

    def state_before(self, window_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return served tokens and deficits per queue for a range starting at ``window_index``."""
        token_offset = window_index * self._window
        if token_offset >= self._tokens:
            return self._lengths.copy(), np.zeros(len(self._lengths))
        time_range = range(int((self._lengths / self._shares).max()) + 2)
        virtual_time = (
            bisect_right(time_range, token_offset, key=lambda t: self._due(t).sum()) - 1
        )
        served = self._due(virtual_time)
        served += _first(
            self._due(virtual_time + 1) - served, token_offset - served.sum()
        )
        return served, np.minimum(self._lengths, virtual_time * self._shares) - served

    def run(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the token count per queue for each window in ``[start, end)``."""
        served, deficits = self.state_before(start)
        remaining = self.state_before(end)[0] - served
        for window_index in range(start, min(end, self.windows)):
            allocated = np.zeros_like(remaining)
            capacity = min(self._window, self._tokens - window_index * self._window)
            while capacity:
                shares = self._shares * (remaining > 0)
                deficits *= remaining > 0
                deficits += (capacity - deficits.sum()) * shares / shares.sum()
                requested = np.maximum(
                    deficits.astype(np.int64), np.where(allocated, 1, self._min_run)
                )
                requested = np.minimum(requested, remaining) * (deficits > 0)
                queue_order = np.argsort(-deficits, kind="stable")
                requested[queue_order] = _first(requested[queue_order], capacity)
                allocated += requested
                remaining -= requested
                deficits -= requested
                capacity -= requested.sum()
            yield allocated


def _first(amounts: np.ndarray, limit: int) -> np.ndarray:
    """Clip ``amounts`` in order so that their cumulative sum does not exceed ``limit``."""
    return np.minimum(amounts, np.maximum(limit - amounts.cumsum() + amounts, 0))
