"""Segmentation lattice representing every tokenization of a batch of texts for a vocabulary.

Texts are split into chunks, mostly words, at boundaries that no piece can span. Each distinct chunk
gets one lattice, with a node per byte position and an edge per piece starting there. A text's
lattice is the concatenation of its chunk lattices.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from fieldlake.llm.arrays import counts_to_offsets, expand_indices, splitmix64
from fieldlake.llm.pieces import PieceVocabulary, find_safe_split_points
from fieldlake.llm.texts import get_bytes_and_offsets


class PieceTrie:
    """Byte-level trie of vocabulary pieces, with a log-weight for each piece.

    Unigram model scores are log-probabilities. A BPE model only provides merge ranks, so its
    pieces are assigned Zipf probabilities. ``alpha`` scales the log-probabilities.
    """

    def __init__(
        self, processor: SentencePieceProcessor, vocab: PieceVocabulary, alpha: float
    ):
        self.joins = vocab.joins
        self.byte_ids = vocab.byte_ids
        self.lengths = np.array([len(surface) for surface in vocab.surfaces], np.int32)
        scores = np.array(processor.get_score(list(range(len(self.lengths)))))
        if (scores == np.rint(scores)).all():
            inverse_ranks = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(inverse_ranks / inverse_ranks[vocab.ordinary].sum())
        scores[self.byte_ids] = scores.min()
        self.weights = alpha * scores

        transitions, terminals = {}, {}
        for piece_id in vocab.ordinary:
            state = 0
            for byte in vocab.surfaces[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminals[state] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(terminals)] = list(terminals.values())

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, returning 0 (the root) where no transition exists."""
        return self._steps.get_indexer(states << 8 | next_bytes) + 1


class Lattice:
    """Segmentation graph whose edges (``piece``, ``source``, ``target``) are sorted by source.

    ``log_chance`` is an edge's log-probability, normalized over all paths from its source to the
    end, so a path's log-probability is the sum over its edges. Nodes are numbered in order of
    distance from the end of their chunk, and those below ``n_ends`` are terminal nodes.
    """

    def __init__(self, texts: pa.Array, trie: PieceTrie):
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        data, text_offsets = get_bytes_and_offsets(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = find_safe_split_points(trie.joins, data)
        is_boundary[text_offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        self.chunk_bounds = np.searchsorted(self._cuts, text_offsets)
        buffers = [None, pa.py_buffer(self._cuts), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(self._cuts) - 1, buffers)
        chunks = chunks.dictionary_encode()
        self._entries = self._build(chunks.dictionary, trie)[chunks.indices.to_numpy()]

    def _build(self, chunks: pa.Array, trie: PieceTrie) -> np.ndarray:
        """Build the edges and return the start node of each chunk."""
        data, offsets = get_bytes_and_offsets(chunks)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        level_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        level, rank = expand_indices(level_sizes)
        level_offsets, self.n_ends = counts_to_offsets(level_sizes), len(lengths)

        positions = offsets[1:][longest_first][rank] - level
        self.source, self.piece = _match_pieces(data, positions, level, trie)
        self._lengths = trie.lengths[self.piece]
        self.target = (
            level_offsets[level[self.source] - self._lengths] + rank[self.source]
        )
        self.edge_bounds = counts_to_offsets(
            np.bincount(self.source, minlength=len(level))
        )
        self._weigh(trie.weights, level_offsets)

        start_nodes = np.zeros(len(lengths), np.int64)
        start_nodes[longest_first] = level_offsets[lengths[longest_first]] + np.arange(
            len(lengths)
        )
        return start_nodes

    def _weigh(self, weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, one level at a time."""
        self.log_chance, log_beta = weights[self.piece], np.zeros(level_offsets[-1])
        for start, end in zip(level_offsets[1:].tolist(), level_offsets[2:].tolist()):
            edges = slice(self.edge_bounds[start], self.edge_bounds[end])
            source = self.source[edges] - start
            scores = self.log_chance[edges] + log_beta[self.target[edges]]
            max_score = np.full(end - start, -np.inf)
            np.maximum.at(max_score, source, scores)
            log_total = max_score + np.log(
                np.bincount(source, np.exp(scores - max_score[source]))
            )
            log_beta[start:end], self.log_chance[edges] = (
                log_total,
                scores - log_total[source],
            )
        self._chance = np.exp(self.log_chance)
        self._chance[self.edge_bounds[self.n_ends + 1 :] - 1] = (
            np.inf
        )  # Absorbs rounding errors.

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, returning the edges and each chunk's offsets into them.

        A text's path depends only on its seed and bytes, not on the rest of the batch.
        """
        row, chunk_index = expand_indices(np.diff(self.chunk_bounds))
        rng_state = seeds[row] ^ splitmix64(chunk_index)
        node, position = self._entries, self._cuts[:-1]
        sampled_edges = np.full(self._cuts[-1], -1, np.int32)
        while len(node):
            rng_state = splitmix64(rng_state)
            edge = self.edge_bounds[node]
            residual = (rng_state >> 11).view(np.int64) * 2.0**-53 - self._chance[edge]
            pending = np.flatnonzero(residual >= 0)
            residual = residual[pending]
            while len(pending):
                edge[pending] = next_edge = edge[pending] + 1
                residual -= self._chance[next_edge]
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending[still_pending]
                residual = residual[still_pending]
            sampled_edges[position] = edge
            node = self.target[edge]
            active = np.flatnonzero(node >= self.n_ends)
            position = position[active] + self._lengths[edge[active]]
            node, rng_state = node[active], rng_state[active]
        edges = sampled_edges[np.flatnonzero(sampled_edges >= 0)].astype(np.int64)
        return edges, np.append(0, np.flatnonzero(self.target[edges] < self.n_ends) + 1)


def _match_pieces(
    data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray, trie: PieceTrie
) -> tuple[np.ndarray, np.ndarray]:
    """Match pieces of up to ``max_lengths`` bytes per node, longest first, with byte fallback."""
    needs_fallback = max_lengths > 0
    nodes = np.flatnonzero(needs_fallback)
    matches = []
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        states = trie.follow(states, data[positions[nodes] + len(matches)])
        pieces = trie.piece_at[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((nodes[matched], pieces[matched]))
        needs_fallback[matches[-1][0]] = False
        active = np.flatnonzero((states > 0) & (max_lengths[nodes] > len(matches)))
        nodes, states = nodes[active], states[active]
    matches.append(
        (np.flatnonzero(needs_fallback), trie.byte_ids[data[positions[needs_fallback]]])
    )
    sources, pieces = (np.concatenate(column) for column in zip(*reversed(matches)))
    order = np.argsort(sources, kind="stable")
    return sources[order], pieces[order]
