"""Parallel reader for binary SAS datasets (``.sas7bdat``).

pandas does the decoding; this module splits each file across tasks. A dataset consists of a header,
a few metadata pages describing the columns, and then fixed-size data pages. Each task takes the data
pages that start in its byte range, prepends the file's header and metadata, and passes them to pandas.
"""

import io
import struct
import sys
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import RAW_COLUMNS, to_ddl

# Pickle this module by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_SPLIT_BYTES = 64 * 1024 * 1024
BATCH_ROWS = 100_000

# SAS7BDAT format constants: the header's padding marker and page size, and the page type offsets, mask and codes.
_PADDING_MARK_AT = 35
_PADDING_MARK = b"3"
_PADDING = 4
_PAGE_SIZE_OFFSET = 200
_PAGE_TYPE_AT_32_BIT = 16
_PAGE_TYPE_AT_64_BIT = 32
_PAGE_TYPE_MASK = 0xFF00
_ROW_PAGE = 0x0100
_MIXED_PAGE = 0x0200


class _PageLayout(NamedTuple):
    """Data page offsets, rows per data page, and the row count of the preceding mixed (metadata and data) pages."""

    offsets: range
    rows_per_page: int
    leading_rows: int


def read_sas(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] = RAW_COLUMNS,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Read the given double and string columns from the SAS datasets in a file, directory or glob.

    Column names are case-insensitive, and dates remain numeric day counts. As in SAS, trailing spaces are trimmed
    and blank strings are null. Compressed files are not splittable, so each is read in batches by a single task.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.sas7bdat")
        .load(path)
    )
    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    )
    types = {
        name: pa.float64() if dtype == "double" else pa.string()
        for name, dtype in columns.items()
    }

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with _open(split["path"]) as file:
                    yield from _read_split(
                        file, range(split["start"], split["start"] + split_bytes), types
                    )

    # Pack small files into shared tasks, but keep one task per core when there are enough files.
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    num_partitions = max(
        ceil(total_bytes / split_bytes),
        min(num_files, spark.sparkContext.defaultParallelism),
        1,
    )
    return splits_df.repartition(num_partitions).mapInArrow(
        read_splits, to_ddl(columns)
    )


def _open(uri: str) -> pa.NativeFile:
    if uri.startswith("file:"):
        return LocalFileSystem().open_input_file(uri.removeprefix("file:"))
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.open_input_file(path)


def _read_split(
    file: pa.NativeFile, split: range, types: Mapping[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    file_reader = SAS7BDATReader(file, convert_dates=False)
    layout = _read_page_layout(file, file_reader)
    if layout is None:
        if split.start == 0:
            file.seek(0)
            yield from _decode_batches(
                SAS7BDATReader(file, convert_dates=False), file_reader.row_count, types
            )
        return
    offsets = layout.offsets
    start = bisect_left(offsets, split.start)
    stop = bisect_left(offsets, split.stop)
    metadata = file.read_at(offsets.start, 0)
    data_pages = file.read_at(
        (stop - start) * offsets.step, offsets.start + start * offsets.step
    )
    split_reader = SAS7BDATReader(
        io.BytesIO(metadata + data_pages), convert_dates=False
    )
    data_page_rows = file_reader.row_count - layout.leading_rows
    num_rows = min(stop * layout.rows_per_page, data_page_rows) - min(
        start * layout.rows_per_page, data_page_rows
    )
    if split.start == 0:
        num_rows += layout.leading_rows
    elif num_rows and layout.leading_rows:
        split_reader.read(layout.leading_rows)
    yield from _decode_batches(split_reader, num_rows, types)


def _read_page_layout(
    file: pa.NativeFile, reader: SAS7BDATReader
) -> _PageLayout | None:
    """Return the page layout, or None if the file is compressed or no layout matches its declared row count."""
    if reader.compression:
        return None

    def unpack_at(offset: int, fmt: str) -> tuple[int, ...]:
        fmt = reader.byte_order + fmt
        return struct.unpack(fmt, file.read_at(struct.calcsize(fmt), offset))

    def read_page_header(offset: int) -> tuple[int, int]:
        page_type, num_blocks, num_subheaders = unpack_at(
            offset + (_PAGE_TYPE_AT_64_BIT if reader.U64 else _PAGE_TYPE_AT_32_BIT),
            "HHH",
        )
        return page_type & _PAGE_TYPE_MASK, num_blocks - num_subheaders

    padding = _PADDING if file.read_at(1, _PADDING_MARK_AT) == _PADDING_MARK else 0
    (page_size,) = unpack_at(_PAGE_SIZE_OFFSET + padding, "I")
    leading_rows = 0
    for offset in range(reader.header_length, file.size() - page_size + 1, page_size):
        page_type, page_rows = read_page_header(offset)
        if page_type == _MIXED_PAGE:
            leading_rows += page_rows
        elif page_type == _ROW_PAGE:
            offsets = range(offset, file.size() - page_size + 1, page_size)
            last_page_type, last_page_rows = read_page_header(offsets[-1])
            total_rows = leading_rows + (len(offsets) - 1) * page_rows + last_page_rows
            is_splittable = (
                last_page_type == _ROW_PAGE and total_rows == reader.row_count
            )
            return (
                _PageLayout(offsets, page_rows, leading_rows) if is_splittable else None
            )
    return None


def _decode_batches(
    reader: SAS7BDATReader, num_rows: int, types: Mapping[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    encoding = (
        "latin-1"
        if reader.inferred_encoding.startswith("unknown")
        else reader.inferred_encoding
    )
    for rows_read in range(0, num_rows, BATCH_ROWS):
        chunk = reader.read(min(BATCH_ROWS, num_rows - rows_read)).rename(
            columns=str.lower
        )
        arrays = []
        for name, arrow_type in types.items():
            values = chunk[name.lower()]
            if arrow_type == pa.string():
                values = values.astype("category").map(
                    lambda raw: raw.decode(encoding), na_action="ignore"
                )
                values = values.astype(object)
            arrays.append(pa.array(values, arrow_type, from_pandas=True))
        yield pa.record_batch(arrays, names=list(types))
