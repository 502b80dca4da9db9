"""Write WARC archives with an index, and read records by index lookup.

The index stores each record's file, offset, length, URL and digest. Callers select index rows with
any DataFrame operation. Only those byte ranges are fetched, and nearby ranges are coalesced into
one request.

The archive folder must be accessible to executors through ``pyarrow.fs``: a shared mount, HDFS or
an object store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.tables import size_aware_join, materialise, deduplicate_by_id
from sensorlake.llm.warc_records import (
    RESPONSE,
    Record,
    coalesce_ranges,
    decode_record,
    encode_record,
)
from sensorlake.sources.files import absolute_path

FILE_BYTES = 1 << 30
GAP_BYTES = 1 << 16
READ_BYTES = 1 << 21
ROWS_PER_BATCH = 256

_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_LOCATION_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_INDEX_SCHEMA = pa.schema(_RECORD_FIELDS | _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema(_RECORD_FIELDS | {"payload": pa.binary()})


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``(page_id, url, html)`` rows to an archive in a new folder and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    stores the payload, and the others become revisit records. Null html is written as an empty
    payload. The index preserves URLs unchanged, including nulls. Rows with a null id are dropped,
    duplicate ids keep the row with the greatest html, and extra columns are ignored. Empty input
    produces an empty index.

    Each task attempt writes its own files, and only successful attempts commit their index rows,
    so files orphaned by a lost executor are never read.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = deduplicate_by_id(pages, "page_id", "payload").withColumn(
        "digest", sha2("payload", 256)
    )

    digest_groups = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("count"))
    )
    pages = size_aware_join(
        pages, digest_groups.where("count > 1"), ["digest"], "left", sized=True
    )
    records = pages.withColumn("refers_to", nullif("original", "page_id")).select(
        *Record._fields
    )

    write_partition = partial(
        _write_files,
        folder=absolute_path(spark, folder),
        archive_id=uuid.uuid4(),
        date=f"{(date or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index, which has one row per record."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    index_df: DataFrame, folder: str, gap: int = GAP_BYTES, read_bytes: int = READ_BYTES
) -> DataFrame:
    """Read the record for each row of ``index_df``. Revisit records have an empty ``payload``.

    Duplicate rows produce duplicate records. A digest mismatch with the index raises an error.
    """
    # Including the page id spreads rows that reference the same record across partitions.
    sort_columns = "file", "offset", "page_id"
    entries = index_df.select("page_id", "url", "digest", *_LOCATION_FIELDS)
    folder = absolute_path(index_df.sparkSession, folder)
    read_partition = partial(_read_files, folder=folder, gap=gap, read_bytes=read_bytes)
    sorted_entries = entries.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_entries.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(
    index_df: DataFrame, folder: str, gap: int = GAP_BYTES, read_bytes: int = READ_BYTES
) -> DataFrame:
    """Read records like ``read_records``, resolving each revisit to its original payload.

    The original payload is also read from the archive, so payloads are never shuffled.
    """
    is_response = col("record_type") == RESPONSE
    revisits = materialise(
        read_records(index_df.where(~is_response), folder, gap, read_bytes)
    )
    full_index = read_index(index_df.sparkSession, folder).selectExpr(
        "page_id AS refers_to", *_LOCATION_FIELDS
    )
    originals = full_index.join(
        revisits.select("refers_to").distinct(), "refers_to", "semi"
    )
    resolved_revisits = size_aware_join(revisits, originals, ["refers_to"]).select(
        *_INDEX_SCHEMA.names
    )
    entries = (
        index_df.where(is_response)
        .select(*_INDEX_SCHEMA.names)
        .union(resolved_revisits)
    )
    return read_records(entries, folder, gap, read_bytes)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path (unescaped, ``s3a://`` for S3)."""
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    archive_id: uuid.UUID,
    date: str,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    records = (Record(**row) for row in _iter_rows(batches))

    def write_records() -> Iterator[dict]:
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(root)
            with fs.open_output_stream(
                f"{root}/{file_name}", None, buffer_size=READ_BYTES
            ) as file:
                for record in chain([first_record], records):
                    offset = file.tell()
                    length = file.write(encode_record(record, archive_id, date))
                    header = record._replace(payload=b"")
                    yield _record_to_row(
                        header, file=file_name, offset=offset, length=length
                    )
                    if offset + length >= file_bytes:
                        break

    index_entries = write_records()
    while batch_rows := list(islice(index_entries, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _INDEX_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, gap: int, read_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for file_name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for group in coalesce_ranges(entries, gap, read_bytes):
                start = group[0]["offset"]
                data = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                members = (
                    data[e["offset"] - start : e["offset"] - start + e["length"]]
                    for e in group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_decode_and_validate, group, members)), _RECORD_SCHEMA
                )


def _decode_and_validate(entry: dict, member: bytes) -> dict:
    """Decode an index entry's record and verify its digest.

    An entry that points to another page's record is returned as a revisit of that page.
    """
    record = decode_record(member)
    has_payload = record.record_type == RESPONSE
    digest = (
        hashlib.sha256(record.payload).hexdigest() if has_payload else record.digest
    )
    if digest != entry["digest"]:
        raise ValueError(
            f"the record at {entry['offset']} of {entry['file']} has another digest"
        )
    if record.page_id != entry["page_id"]:
        record = record._replace(page_id=entry["page_id"], refers_to=record.page_id)
    return _record_to_row(record._replace(url=entry["url"]))


def _record_to_row(record: Record, **extra_fields: object) -> dict:
    return record._asdict() | {"record_type": record.record_type} | extra_fields
