"""Executor-side parsing of CSV lines into records keyed by column name.

Spark's built-in CSV reader applies one header to all files by position, and silently merges the
rows after an unclosed quote into one field. This parser reads each file with its own header and
enforces strict quoting.
"""

from __future__ import annotations

import csv
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa

from paycanon.schema import BAD_HEADER, CSV_CELLS, CSV_ERROR

RECORD_SCHEMA = f"{CSV_CELLS} map<string,string>, {CSV_ERROR} struct<kind:string,reason:string,line:string,file:string>"

_BATCH_CHARACTERS = 2 << 20


class _ParseFailure(NamedTuple):
    kind: str
    reason: str
    line: str
    file: str


def parse_files(
    batches: Iterator[pa.RecordBatch], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse ``(file, line)`` rows of unsplit files into ``RECORD_SCHEMA`` records, each with values or an error."""
    lines = chain.from_iterable(
        zip(batch["file"].to_pylist(), batch["line"].to_pylist()) for batch in batches
    )
    for file, group in groupby(lines, itemgetter(0)):
        yield from _parse_file(
            unquote(file),
            (line.decode(errors="replace") + "\n" for _, line in group),
            required,
        )


def _parse_file(
    file: str, lines: Iterator[str], required: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    records = _iter_records(lines)
    if not (header_record := next(records, None)):
        return
    header = [
        name or f"_c{position}" for position, name in enumerate(header_record[0] or ())
    ]
    if header_error := _validate_header(header, required):
        # Report the header line itself only if the file has no data rows, so the error is not lost.
        records = chain([next(records, header_record)], records)

    def validate_record(
        cells: list[str] | None, raw_text: str
    ) -> list[str] | _ParseFailure:
        if header_error:
            return _ParseFailure(BAD_HEADER, header_error, raw_text, file)
        if cells is None:
            return _ParseFailure(
                "unreadable",
                "line has a quote that is not properly closed",
                raw_text,
                file,
            )
        if len(cells) != len(header):
            return _ParseFailure(
                "unreadable", "line does not match the header", raw_text, file
            )
        return cells

    rows, batch_chars = [], 0
    for cells, raw_text in records:
        rows.append(validate_record(cells, raw_text))
        if (batch_chars := batch_chars + len(raw_text)) >= _BATCH_CHARACTERS:
            yield _to_record_batch(header, rows)
            rows, batch_chars = [], 0
    if rows:
        yield _to_record_batch(header, rows)


def _validate_header(header: Sequence[str], required: Sequence[str]) -> str | None:
    if len({name.lower() for name in header}) < len(header):
        return "header names a column twice"
    if missing := [name for name in required if name not in header]:
        return f"header lacks required columns: {', '.join(missing)}"
    return None


def _iter_records(lines: Iterator[str]) -> Iterator[tuple[list[str] | None, str]]:
    """Yield each record's cells and raw text. If malformed, yield ``(None, first_line)`` and resume after that line."""
    csv.field_size_limit(sys.maxsize)
    retry_lines: deque[str] = deque()
    consumed_lines: list[str] = []

    def iter_lines() -> Iterable[str]:
        while line := retry_lines.popleft() if retry_lines else next(lines, ""):
            consumed_lines.append(line)
            yield line

    while True:
        try:
            for cells in csv.reader(iter_lines(), strict=True):
                if cells:
                    yield cells, "".join(consumed_lines).rstrip("\r\n")
                consumed_lines.clear()
            return
        except csv.Error:
            yield None, consumed_lines[0].rstrip("\r\n")
            retry_lines.extendleft(reversed(consumed_lines[1:]))
            consumed_lines.clear()


def _to_record_batch(
    header: Sequence[str], rows: Sequence[list[str] | _ParseFailure]
) -> pa.RecordBatch:
    errors = [row if isinstance(row, _ParseFailure) else None for row in rows]
    values = [
        cell or None for row, error in zip(rows, errors) if not error for cell in row
    ]
    offsets = np.cumsum(
        [0, *(0 if error else len(header) for error in errors)], dtype=np.int32
    )
    keys = pa.array(header, pa.string()).take(
        np.arange(len(values)) % max(len(header), 1)
    )
    return pa.record_batch(
        {
            CSV_CELLS: pa.MapArray.from_arrays(
                offsets, keys, pa.array(values, pa.string())
            ),
            CSV_ERROR: pa.array(
                errors, pa.struct(dict.fromkeys(_ParseFailure._fields, pa.string()))
            ),
        }
    )
