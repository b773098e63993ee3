"""Finding repeated passages takes memory for a part of a batch of texts, however long the texts are."""

import tracemalloc

import numpy as np
import pyarrow as pa

from moodweave.llm import repeated_passages


def test_memory_does_not_grow_with_the_batch():
    """Made-up texts of nearly a megabyte each, in which every window is looked at."""
    places = np.arange(0, 150_000, repeated_passages.PERIOD, np.int32)
    body = " ".join(f"w{j % 9973}" for j in range(len(places) * repeated_passages.PERIOD))
    find = repeated_passages._sightings(repeated_passages._windows(35))

    def peak(n):
        texts = [f"first{i} {body}" for i in range(n)]
        batch = pa.RecordBatch.from_pydict({"text_id": pa.array(range(n), pa.int64()), "text": texts,
                                            "places": pa.array([places] * n, pa.list_(pa.int32()))})
        tracemalloc.start()
        try:
            known = {text for rows in find(iter([batch])) for text in rows.column("text_id").unique().to_pylist()}
            return known, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    few, many = peak(8), peak(32)
    assert few[0] == set(range(8)) and many[0] == set(range(32))
    assert many[1] < 1.5 * few[1]
