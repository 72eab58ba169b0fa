"""Memory that hashing whole text columns takes."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from cinerate.llm.text_arrays import byte_sums, hash_words, row_slices, shingle_sets, text_bytes, word_spans


def test_hashing_text_takes_little_memory():
    batch = pa.record_batch({"text": ["a few words to be hashed " * 40] * 4000})
    tracemalloc.start()
    try:
        for part in row_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, of_row = word_spans(data, offsets)
            shingle_sets(hash_words(byte_sums(data, starts), starts, ends), of_row)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()
