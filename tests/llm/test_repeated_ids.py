"""Repeated strings in chunks whose documents share an id."""

from __future__ import annotations

import numpy as np

from reelrank.llm.repeated_text import SuffixFamily


def test_every_chunk_with_a_later_document_is_told():
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        for batch in (1, 3):
            family = SuffixFamily(report_winners=False)
            ids, chunks = np.array([5, 5, 3])[order], np.array([10, 11, 12])[order]
            for i in range(0, 3, batch):
                family.add(np.full(len(ids[i:i + batch]), 7, np.uint64), ids[i:i + batch], chunks[i:i + batch])
            family.settle()
            assert {int(c) for found, _ in family.found for c in found} == {10, 11}
