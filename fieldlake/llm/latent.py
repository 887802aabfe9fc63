"""TF-IDF passage vectors and latent semantic indexing, using a distributed randomised SVD."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import counts_to_offsets, expand_indices
from fieldlake.llm.corpus import sum_over_texts
from fieldlake.llm.texts import TextBuffer

PASSAGE_WORDS = 32

# Number of hash buckets for words, which bounds the size of the frequency table.
NUM_TERMS = 2**18

_OVERSAMPLING = 8
_ENTRIES_PER_BATCH = 2_048


class Passages:
    """A batch of texts split into passages that start every ``stride`` words and cover every word.

    Words are lowercased alphanumeric runs. The last passage of a text is shifted back to keep its
    full length. ``passage``, ``term`` and ``count`` hold the term count matrix in COO format.
    """

    def __init__(self, column: pa.Array, stride: int = PASSAGE_WORDS):
        self.words = words = TextBuffer(pc.utf8_lower(column)).runs_of(str.isalnum)
        self.hashes = words.hashes()
        last_start = np.maximum(words.counts - PASSAGE_WORDS, 0)
        self.row, index = expand_indices(
            np.where(words.counts > 0, -(-last_start // stride) + 1, 0)
        )
        self.offset = np.minimum(index * stride, last_start[self.row])

        terms = np.append(
            self.hashes & NUM_TERMS - 1, np.zeros(PASSAGE_WORDS, np.uint64)
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            terms.astype(np.int32), PASSAGE_WORDS
        )
        term_ids = windows[words.bounds[self.row] + self.offset]
        short_passages = np.flatnonzero(words.counts[self.row] < PASSAGE_WORDS)
        is_word = (
            np.arange(PASSAGE_WORDS) < words.counts[self.row[short_passages], None]
        )
        term_ids[short_passages] = np.where(
            is_word, term_ids[short_passages], NUM_TERMS
        )
        term_ids.sort(axis=1)
        is_run_start = np.ones(term_ids.shape, bool)
        np.not_equal(term_ids[:, 1:], term_ids[:, :-1], out=is_run_start[:, 1:])
        run_starts = np.flatnonzero(is_run_start)
        self.passage = run_starts // PASSAGE_WORDS
        self.term = term_ids.ravel()[run_starts].astype(np.int64)
        self.count = np.diff(run_starts, append=term_ids.size)

    def __len__(self) -> int:
        return len(self.row)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def transposed(self) -> "SparseMatrix":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        entries = (self.columns[order], self.rows[order], self.values[order])
        return SparseMatrix(*entries, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with equal entry counts into dense products."""
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        row_nnz = np.bincount(self.rows, minlength=self.shape[0])
        row_offsets = counts_to_offsets(row_nnz)
        for nnz in np.flatnonzero(np.bincount(row_nnz)[1:]) + 1:
            matching_rows = np.flatnonzero(row_nnz == nnz)
            batch_size = _ENTRIES_PER_BATCH // nnz + 1
            for start in range(0, len(matching_rows), batch_size):
                rows = matching_rows[start : start + batch_size]
                entries = row_offsets[rows, None] + np.arange(nnz)
                factors = dense.take(self.columns[entries], axis=0)
                product[rows] = (self.values[entries][:, None] @ factors)[:, 0]
        return product


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Return each term's IDF over all passages, then a 0 for the term that pads short passages."""

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        passages = Passages(batch["text"])
        np.add.at(counts, passages.term, 1.0)
        counts[-1] += len(passages)

    counts = sum_over_texts(texts, accumulate_counts, (NUM_TERMS + 2,))
    return np.append(np.log((counts[-1] + 2) / (counts[:NUM_TERMS] + 1)), 0).astype(
        np.float32
    )


class TermSpace:
    """L2-normalised TF-IDF vectors, restricted to the query vocabulary.

    Other terms add nothing to the dot product with a query, so the query vocabulary bounds the size
    of every matrix. ``queries`` holds the query vectors.
    """

    def __init__(self, queries: Passages, idf: np.ndarray):
        terms = np.setdiff1d(queries.term, [NUM_TERMS])
        self._idf, self.size = idf, len(terms)
        self._columns = np.full(NUM_TERMS + 1, -1, np.int32)
        self._columns[terms] = np.arange(len(terms))
        self.queries = self.vectors(queries)

    def vectors(self, passages: Passages) -> SparseMatrix:
        sublinear_tf = 1 + np.log(np.arange(1, PASSAGE_WORDS + 1, dtype=np.float32))
        weights = sublinear_tf[passages.count - 1] * self._idf[passages.term]
        norms = np.sqrt(np.bincount(passages.passage, weights * weights)).astype(
            np.float32
        )
        columns = self._columns[passages.term]
        vocab_entries = np.flatnonzero(columns >= 0)
        rows = passages.passage[vocab_entries]
        values = weights[vocab_entries] / norms[rows]
        return SparseMatrix(
            rows, columns[vocab_entries], values, (len(passages), self.size)
        )


def compute_latent_bases(
    texts: DataFrame, spaces: Sequence[TermSpace], rank: int, seed: int = 0
) -> list[np.ndarray]:
    """Return the top right singular vectors of each space's matrix A of all passages and queries.

    Corpus and query passages are scaled to have equal total weight. Each task multiplies its rows
    of A by a shared random matrix R and then by their transpose, and Spark sums the results into
    A^T A R. The Nystrom method recovers the SVD from this single pass (Halko, Martinsson and Tropp,
    "Finding structure with randomness", 2011). All spaces share the pass, so the texts are read and
    split into passages only once.
    """
    projections = [
        _random_orthonormal_matrix(space.size, rank + _OVERSAMPLING, seed)
        for space in spaces
    ]
    sketch_ends = np.cumsum([proj.size for proj in projections])

    def compute_sketches(passages: Passages) -> np.ndarray:
        """Return the flattened, concatenated sketches followed by the passage count."""
        matrices = (space.vectors(passages) for space in spaces)
        sketches = [
            matrix.transposed() @ (matrix @ proj)
            for matrix, proj in zip(matrices, projections)
        ]
        return np.concatenate([*sketches, np.float32(len(passages))], axis=None)

    def accumulate_sketches(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += compute_sketches(Passages(batch["text"]))

    *totals, n_passages = np.split(
        sum_over_texts(texts, accumulate_sketches, (sketch_ends[-1] + 1,)), sketch_ends
    )
    return [
        _basis(
            total.reshape(proj.shape) / np.maximum(n_passages, 1),
            space.queries,
            proj,
            rank,
        )
        for total, space, proj in zip(totals, spaces, projections)
    ]


def _random_orthonormal_matrix(size: int, n_columns: int, seed: int) -> np.ndarray:
    gaussian = np.random.default_rng(seed).normal(size=(size, n_columns))
    return np.ascontiguousarray(np.linalg.qr(gaussian).Q, np.float32)


def _basis(
    corpus_sketch: np.ndarray, queries: SparseMatrix, projection: np.ndarray, rank: int
) -> np.ndarray:
    sketch = (
        corpus_sketch + queries.transposed() @ (queries @ projection) / queries.shape[0]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(projection.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


class LatentIndex:
    """An index for finding passages similar to a query passage in the latent space."""

    def __init__(self, space: TermSpace, basis: np.ndarray):
        self._space, self._basis = space, basis
        embeddings = space.queries @ basis
        self._queries = (
            embeddings
            / np.maximum((embeddings * embeddings).sum(axis=1)[:, None], 1e-6)
        ).T

    def search(
        self,
        passages: Passages,
        min_cosine: float,
        also: Iterable[tuple[slice, int]] = (),
    ) -> tuple[np.ndarray, ...]:
        """Return passage, query and score arrays for pairs that reach ``min_cosine`` or are in ``also``.

        The score is the cosine between the passage and the query's latent projection, divided by
        the cosine between the query and that projection. An exact copy therefore scores 1 at any
        rank, and at full rank the score equals the TF-IDF cosine similarity.
        """
        cosines = (self._space.vectors(passages) @ self._basis) @ self._queries
        is_candidate = cosines >= min_cosine
        for pair in also:
            is_candidate[pair] = True
        flat_indices = np.flatnonzero(is_candidate)
        return *np.divmod(flat_indices, cosines.shape[1]), cosines.ravel()[flat_indices]
