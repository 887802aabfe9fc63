"""Executor-side file I/O for ``bucket``. Reads raw bytes without parsing CSV fields."""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs

_QUOTE_OR_NEWLINE = re.compile(rb'["\n]')
_BLANK_BYTES = "\ufeff\r\n".encode()
_LOOKAHEAD_BYTES = 64 * 1024
_BATCH_BYTES = 16 * 1024 * 1024

_LISTING_SCHEMA = pa.schema([("object_key", pa.string()), ("size", pa.int64())])
_QUOTE_COUNT_SCHEMA = pa.schema(
    [("object_key", pa.string()), ("start", pa.int64()), ("quotes", pa.int64())]
)
_BODY_SCHEMA = pa.schema([("object_key", pa.string()), ("body", pa.binary())])

Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style directory path or URI to a PyArrow file system and path."""
    root = re.sub(r"\Afile:(//)?", "", root)
    if "://" not in root:
        return fs.LocalFileSystem(), os.path.abspath(root)
    file_system, path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", root))
    return file_system, path.rstrip("/")


def list_entries(root: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each directory (an entry with a null size) into its contents; files pass through."""
    file_system, base_path = resolve_filesystem(root)
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            if entry["size"] is not None:
                entries.append(entry)
                continue
            directory = f"{base_path}/{entry['object_key']}".rstrip("/")
            for info in file_system.get_file_info(
                fs.FileSelector(directory, recursive=recursive)
            ):
                if info.is_file or not recursive:
                    entries.append(
                        {
                            "object_key": info.path[len(base_path) + 1 :],
                            "size": info.size,
                        }
                    )
        yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)


def count_quotes(root: str, piece_bytes: int, batches: Batches) -> Batches:
    """Count the quote characters in the chunk preceding each ``start`` offset."""
    file_system, base_path = resolve_filesystem(root)
    for batch in batches:
        chunks = batch.to_pylist()
        for chunk in chunks:
            with file_system.open_input_file(
                f"{base_path}/{chunk['object_key']}"
            ) as file:
                preceding_data = file.read_at(piece_bytes, chunk["start"] - piece_bytes)
            chunk["quotes"] = preceding_data.count(b'"')
        yield pa.RecordBatch.from_pylist(chunks, _QUOTE_COUNT_SCHEMA)


def read_pieces(root: str, piece_bytes: int, batches: Batches) -> Batches:
    """Read the complete records of each chunk, prefixed with the file's header."""
    file_system, base_path = resolve_filesystem(root)
    bodies, buffered_bytes = [], 0
    for batch in batches:
        for chunk in batch.to_pylist():
            with file_system.open_input_file(
                f"{base_path}/{chunk['object_key']}"
            ) as file:
                body = _read_chunk(
                    file, chunk["start"], piece_bytes, chunk["in_quotes"]
                )
            bodies.append({"object_key": chunk["object_key"], "body": body})
            buffered_bytes += len(body)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(bodies, _BODY_SCHEMA)
                bodies, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(bodies, _BODY_SCHEMA)


def _read_chunk(file: pa.NativeFile, start: int, length: int, in_quotes: bool) -> bytes:
    data = file.read_at(min(length, file.size() - start), start)
    if len(data) == file.size():
        return data

    header = b""
    while len(header) < file.size() and not header.strip(_BLANK_BYTES):
        header += _read_to_record_end(file, len(header), False)

    # A record that spans a chunk boundary belongs to the earlier chunk.
    skip_bytes = max(
        len(_read_to_record_end(file, start, in_quotes)), len(header) - start
    )
    ends_in_quotes = in_quotes != bool(data.count(b'"') % 2)
    return (
        header
        + (data + _read_to_record_end(file, start + len(data), ends_in_quotes))[
            skip_bytes:
        ]
    )


def _read_to_record_end(file: pa.NativeFile, offset: int, in_quotes: bool) -> bytes:
    """Read from ``offset`` up to and including the next unquoted newline."""
    chunks = []
    for position in range(offset, file.size(), _LOOKAHEAD_BYTES):
        chunk = file.read_at(min(_LOOKAHEAD_BYTES, file.size() - position), position)
        for match in _QUOTE_OR_NEWLINE.finditer(chunk):
            if match.group() == b'"':
                in_quotes = not in_quotes
            elif not in_quotes:
                return b"".join([*chunks, chunk[: match.end()]])
        chunks.append(chunk)
    return b"".join(chunks)
