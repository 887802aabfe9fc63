"""Counting tokens: texts are encoded in batches of even size, and only the lengths leave Python."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldlake.llm.arrays import slices_by_weight
from fieldlake.llm.corpus import select_id_and_text, map_text_batches
from fieldlake.llm.pieces import (
    PieceVocabulary,
    find_safe_split_points,
    is_lossless,
    resolve_tokenizer_path,
)

PART_BYTES = 2**13
BATCH_BYTES = 2**18

_SPACE_BETWEEN_WORDS = re.compile(rb"(?<=[A-Za-z0-9.,]) (?=[A-Za-z0-9])")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    part_bytes: int = PART_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` in UTF-8, and ``n_tokens`` as the tokenizer counts them.

    The tokenizer is a SentencePiece ``.model`` or a ``.json`` of the tokenizers library. No special
    tokens are added, and nothing is padded or cut off. A long text is split about every
    ``part_bytes`` at a place where the count cannot change, and the parts are encoded about
    ``batch_bytes`` at a time. A stretch without such a place is encoded whole.

    A null text is empty and has no tokens. Repeated rows and rows without an id each get a row,
    other columns are ignored, and no rows give no rows.
    """
    file = resolve_tokenizer_path(tokenizer_path)
    counter = (
        _JsonTokenizerCounter if file.suffix == ".json" else _SentencePieceCounter
    )(file.read_bytes())

    def count(batch: pa.RecordBatch) -> dict:
        rows, parts = [], []
        totals = np.zeros(len(batch), np.int64)
        for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
            first, *further = _split_text(text, counter, part_bytes)
            rows += [row] * (1 + len(further))
            parts += [first, *[counter.lead_in + part for part in further]]
            totals[row] -= counter.lead_in_tokens * len(further)
        for some in slices_by_weight(
            np.array([len(part) for part in parts]), batch_bytes
        ):
            np.add.at(
                totals,
                rows[some],
                counter.lengths([part.decode() for part in parts[some]]),
            )
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": totals,
        }

    texts = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return map_text_batches(texts, count, "doc_id long, n_bytes long, n_tokens long")


class _SentencePieceCounter:
    """A lossless model can be cut between any two characters that no piece holds side by side.

    It puts a space before whatever it encodes, so a further part is led in by a line break, which
    joins nothing, and the tokens of that lead-in are taken off again. A model that normalises its
    input is not split.
    """

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._joins = PieceVocabulary(self._processor).joins
        self.lead_in = b"\n"
        self.lead_in_tokens = len(self._processor.encode("\n"))
        self._splits = is_lossless(self._processor) and not self._joins[ord("\n")].any()

    def next_cut(self, text: bytes, start: int) -> int | None:
        data, reach = np.frombuffer(text, np.uint8), 256
        for at in range(start, len(text) if self._splits else 0, reach):
            near = data[at - 1 : at + reach]
            safe = find_safe_split_points(self._joins, near) & (near[1:] >> 6 != 2)
            # The model reads its own mark for a space, the bytes E2 96 81, as a space.
            safe &= (near[1:] != 0xE2) & (near[:-1] != 0x81)
            if safe.any():
                return at + int(safe.argmax())
        return None

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


class _JsonTokenizerCounter:
    """A tokenizer that first splits its input into words can be cut at a space between two."""

    lead_in, lead_in_tokens = b"", 0

    def __init__(self, model: bytes):
        settings = {**json.loads(model), "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(settings))
        splitter = self._tokenizer.pre_tokenizer
        probes = ("one two", "one", " two")
        whole, *halves = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in probes
        )
        self._splits = (
            splitter is not None
            and len(splitter.pre_tokenize_str(probes[0])) == 2
            and whole.ids == halves[0].ids + halves[1].ids
        )

    def next_cut(self, text: bytes, start: int) -> int | None:
        found = self._splits and _SPACE_BETWEEN_WORDS.search(text, start)
        return found.start() if found else None

    def lengths(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


def _split_text(
    text: bytes, counter: _SentencePieceCounter | _JsonTokenizerCounter, size: int
) -> Iterator[bytes]:
    start = 0
    while len(text) - start > size and (cut := counter.next_cut(text, start + size)):
        yield text[start:cut]
        start = cut
    yield text[start:]
