"""The per-partition step of ``graph.connected_components``, run on the executors."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa

_BATCHES_PER_CHUNK = 50


def propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the lowest-ranked node reachable within that chunk."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        ranks = np.zeros(len(endpoints.dictionary), np.int64)
        ranks[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
        rank_order = np.argsort(ranks)
        src, dst = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)

        leaders = np.arange(len(ranks))
        while (leaders[src] != leaders[dst]).any():
            low, high = np.sort([leaders[src], leaders[dst]], axis=0)
            np.minimum.at(leaders, high, low)
            while (leaders != leaders[leaders]).any():
                leaders = leaders[leaders]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary.take(rank_order),
                "leader": endpoints.dictionary.take(rank_order[leaders]),
                "rank": ranks[rank_order[leaders]],
                "degree": np.bincount(src, minlength=len(ranks)),
            }
        )
