"""Cache expensive per-word values across the batches of a task."""

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

# Approximate memory overhead of a dictionary entry, excluding the key's text.
ENTRY_BYTES = 130


class Memo:
    """String-keyed cache that calls `compute` on misses and is cleared once over `budget` bytes."""

    def __init__(
        self, compute: Callable[[pa.Array], np.ndarray], budget: int = 80 << 20
    ):
        self.compute = compute
        self.budget = budget
        self.known: dict[str, float] = {}
        self.used = 0

    def __call__(self, distinct_keys: pa.Array) -> np.ndarray:
        if self.used > self.budget:
            self.known, self.used = {}, 0
        keys = distinct_keys.to_numpy(zero_copy_only=False)
        values = np.fromiter(
            map(self.known.get, keys, repeat(np.nan)), float, len(keys)
        )
        is_miss = np.isnan(values)
        if is_miss.any():
            missing_keys = distinct_keys.filter(is_miss)
            values[is_miss] = computed = self.compute(missing_keys)
            self.known.update(zip(keys[is_miss], computed.tolist()))
            self.used += missing_keys.nbytes + ENTRY_BYTES * len(missing_keys)
        return values
