"""Memory for comparing strings that may share a part."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tideline.llm import repeated_bytes


def test_memory_follows_buckets_not_batches():
    """Random letters made up for the test: pairs of strings share the 120 in their middle."""
    rng = np.random.default_rng(1)
    letters = lambda n: rng.integers(97, 123, n, dtype=np.uint8).tobytes()
    middles = [letters(120) for _ in range(2500)]
    strings = [x for middle in middles for x in (letters(24) + middle + letters(24), letters(24).upper() + middle + letters(24).upper())]
    n = len(strings)
    compare = repeated_bytes._earliest(100)
    tracemalloc.start()
    row, offset, length, doc, first = compare(np.arange(n) // 2, pa.array(strings, pa.binary()), np.arange(n), np.zeros(n, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
    order = np.argsort(row)
    assert (row[order] == np.arange(n)).all() and (doc[order] == np.arange(n) // 2 * 2).all()
    assert (offset == 24).all() and (length == 120).all() and (first == 24).all()
