"""Tokenizer path resolution and byte-level access to a SentencePiece vocabulary."""

import os
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"


def resolve_tokenizer_path(path: str | None) -> Path:
    """Return ``path`` if given, otherwise the default model in the ``TOKENIZER_DIR`` directory.

    The file is read on the driver and shipped with the tasks, so executors need no local copy.
    """
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def is_lossless(processor: SentencePieceProcessor) -> bool:
    """Return whether normalization only prepends a space and the model has byte fallback."""
    probe = " A  ﬁ\n\t"
    preserves_text = processor.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
    return preserves_text and processor.is_byte(processor.piece_to_id("<0x0A>"))


class PieceVocabulary:
    """Byte-level view of a SentencePiece model's vocabulary.

    ``surfaces`` holds the decoded bytes of each id, ``ordinary`` the ids matched against text, and
    ``byte_ids`` the fallback id for each byte. ``joins[a, b]`` is true if any piece contains byte
    ``a`` followed by byte ``b``; otherwise, every segmentation splits between those two bytes.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.surfaces, self.ordinary = [], []
        self.byte_ids = np.zeros(256, np.int32)
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                self.byte_ids[surface[0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surface = processor.decode([piece_id]).encode()
            else:
                surface = piece.replace(_SPACE_MARK, " ").encode()
                self.ordinary.append(piece_id)
            self.surfaces.append(surface)

        ordinary_surfaces = (self.surfaces[piece_id] for piece_id in self.ordinary)
        byte_pairs = {
            pair for surface in ordinary_surfaces for pair in zip(surface, surface[1:])
        }
        self.joins = np.zeros((256, 256), bool)
        self.joins[tuple(zip(*byte_pairs))] = True


def find_safe_split_points(joins: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask over adjacent byte pairs that is true where no piece contains the pair."""
    return ~joins.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])
