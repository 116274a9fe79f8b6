"""Decode a folder of raw workbooks into staged sheet rows, on the executors.

Each input row is one file (path, name, time, length, bytes). ``mapInArrow``
decodes files one at a time, each once. A file that cannot be read to its end
yields one row with ``read_error`` set and never stops the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgermatch import schemas as S
from ledgermatch.operators.ingest import not_in_ledger
from ledgermatch.session import ship_package
from ledgermatch.sources.xlsx import WorkbookError, decode_first_sheet

# Decompressed bytes allowed per workbook package.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024
# Staged rows per output Arrow batch.
OUTPUT_BATCH_ROWS = 4096

_ARROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("file_name", pa.string()),
        ("modification_time", pa.timestamp("us")),
        ("file_length", pa.int64()),
        ("header", pa.list_(pa.string())),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("read_error", pa.string()),
    ]
)


def _decode_file(about: list, content: bytes | None, max_bytes: int) -> list[pa.RecordBatch]:
    """All staged rows of one file, or its single error row.

    The rows are held until the file is read to its end, as packed Arrow batches;
    the limit on decompressed bytes bounds them.
    """

    def staged(rows: Sequence[tuple], error: str | None = None) -> pa.RecordBatch:
        columns = [[value] * len(rows) for value in about] + [list(c) for c in zip(*rows)] + [[error] * len(rows)]
        return pa.RecordBatch.from_pydict(dict(zip(_ARROW_SCHEMA.names, columns)), schema=_ARROW_SCHEMA)

    try:
        return [staged(rows) for rows in batched(decode_first_sheet(content or b"", max_bytes), OUTPUT_BATCH_ROWS)]
    except WorkbookError as exc:
        error = str(exc) or "unreadable"
    except Exception as exc:  # any other decoding failure is this file's problem only
        error = f"unreadable: {type(exc).__name__}"
    return [staged([(None, None, None)], error)]


def decode_workbooks(workbook_files: DataFrame, max_bytes: int = MAX_DECOMPRESSED_BYTES) -> DataFrame:
    """Staged sheet rows (the ``sheet_rows`` shape) for every workbook file: its rows, or one error row."""
    ship_package(workbook_files.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *about, content in zip(*(column.to_pylist() for column in batch.columns)):
                yield from _decode_file(about, content, max_bytes)

    files = workbook_files.select("path", "file_name", "modification_time", "length", "content")
    return files.mapInArrow(decode, S.SHEET_ROWS)


def new_workbooks(workbook_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files that no earlier run has ingested, so that only their bytes are decoded."""
    named = workbook_files.withColumnsRenamed({"path": "source_file", "length": "file_length"})
    return not_in_ledger(named, ledger).withColumnsRenamed({"source_file": "path", "file_length": "length"})
