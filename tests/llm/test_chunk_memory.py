"""What looking through a chunk of text takes in memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from reelrank.llm import chunks
from reelrank.llm.repeated_text import _Chunk


def test_runs_of_a_chunk_take_bounded_memory():
    # Made-up text: random letters.
    letters = np.random.default_rng(1).integers(97, 123, (1000, 2000), dtype=np.uint8)
    table = pa.table({"chunk": np.zeros(1000, np.int32), "id": np.arange(1000), "text": [row.tobytes().decode() for row in letters]})
    chunks._powers.cache_clear()
    tracemalloc.start()
    try:
        _Chunk(table, None, 100).anchors()
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 53 * letters.size
