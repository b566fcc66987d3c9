"""Memory-bounded reuse of work on words that recur within one Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

#: Memory of one cache. Where texts have no blanks, a "word" may be a whole passage, so words aren't counted but weighed.
MAX_BYTES = 150_000_000
#: What an entry takes besides the characters of its word (up to four bytes each) and its value.
ENTRY_BYTES = 160


class WordCache(dict):
    """A dict that computes the value of an unseen word, and starts afresh once it is full.

    ``map(cache.__getitem__, words)`` runs at dict speed for known words; ``max_bytes`` bounds the memory whatever
    the number and length of distinct words in the corpus.
    """

    def __init__(self, compute: Callable[[str], bytes], max_bytes: int = MAX_BYTES):
        super().__init__()
        self._compute = compute
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, word: str) -> bytes:
        value = self._compute(word)
        size = 4 * len(word) + len(value) + ENTRY_BYTES
        if self._bytes + size > self._max_bytes:
            self.clear()
            self._bytes = 0
        if size <= self._max_bytes:
            self[word] = value
            self._bytes += size
        return value


def id_lists(rows: Iterable[bytes]) -> pa.Array:
    """One Arrow list of integers per row from packed little-endian 32-bit ids."""
    rows = list(rows)
    ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
    if ends[-1] >= 2**31:
        raise ValueError("one Arrow batch holds over 2^31 tokens; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    values = np.frombuffer(b"".join(rows), dtype="<i4")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
