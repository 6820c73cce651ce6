"""Executor-side splitting of arbitrarily large JSON files into small arrays.

This module only finds element boundaries. Malformed content is passed through in the output
arrays for the downstream JSON parser to reject.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

# Files are read in chunks split on this delimiter, because an entire array may be on a single line.
CHUNK_DELIMITER = "}"
ARRAY_SCHEMA = "file string, value binary"

_BLOCK_BYTES = 1 << 18


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``(file, size, piece)`` rows of unsplit files into ``ARRAY_SCHEMA`` rows.

    Each file may be a single JSON array or newline-delimited JSON.
    """
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    for (file, size), group in groupby(rows, itemgetter(0, 1)):
        blocks = _iter_blocks(map(itemgetter(2), group), size)
        first_block = next(filter(None, map(bytes.lstrip, blocks)), b"")
        split_fn = _split_array if first_block.startswith(b"[") else _split_lines
        for array in split_fn(chain([first_block], blocks)):
            yield pa.record_batch({"file": [file], "value": [array]})


def _iter_blocks(chunks: Iterator[bytes], size: int) -> Iterator[bytes]:
    """Reassemble a file's chunks into blocks, excluding any byte order mark (BOM)."""
    delimiter = CHUNK_DELIMITER.encode()
    block = bytearray(next(chunks))
    for chunk in chunks:
        block += delimiter + chunk
        if len(block) >= _BLOCK_BYTES:
            size -= len(block)
            yield bytes(block)
            block.clear()
    # The scan silently drops the BOM and a trailing delimiter, so both can only be inferred from the file size.
    yield bytes(block) + delimiter * ((size - len(block)) % len(BOM_UTF8))


def _split_lines(blocks: Iterator[bytes]) -> Iterator[bytes]:
    remainder = b""
    for block in chain(blocks, [b"\n"]):
        *lines, remainder = (remainder + block).split(b"\n")
        if non_blank_lines := list(filter(bytes.strip, lines)):
            yield b"[" + b",".join(non_blank_lines) + b"]"


def _split_array(blocks: Iterator[bytes]) -> Iterator[bytes]:
    buffer, scanned_bytes = next(blocks), 0
    for block in blocks:
        # Rescan only once the buffer has doubled, to limit repeated scans of a very large element.
        if len(buffer) >= 2 * scanned_bytes:
            if split_offset := _find_last_separator(buffer):
                yield buffer[:split_offset] + b"]"
                buffer = b"[" + buffer[split_offset + 1 :]
            scanned_bytes = len(buffer)
        buffer += block
    yield buffer


def _find_last_separator(array_prefix: bytes) -> int:
    """Return the offset of the last comma between top-level elements in a JSON array prefix, or 0 if none."""
    data = np.frombuffer(
        array_prefix.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(
        ~np.logical_xor.accumulate(data == ord('"')) & (data > ord(" "))
    )
    chars = data[offsets]
    depth = np.cumsum(np.isin(chars, list(b"[{"))) - np.cumsum(
        np.isin(chars, list(b"]}"))
    )
    is_separator = (
        (chars[1:-1] == ord(","))
        & (depth[1:-1] == 1)
        & (chars[:-2] != ord("["))
        & (chars[2:] != ord("]"))
    )
    return int(offsets[1:-1][is_separator].max(initial=0))
