"""Read and write token ids as length-delimited binary records, with an offset index for shuffled reads.

A dataset directory contains shards in record order and a Parquet table, ``manifest``, that lists them. The manifest
is written last, and unlisted shards are ignored. All numbers are little-endian.

``shard-N.records`` has one frame per document::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload: int64 doc_id, uint8 1 if doc_id is not null, uint8 bytes per token id (2 or 4), the token ids
    uint32  masked CRC-32 of the payload

``shard-N.index`` has three uint64 per frame: its byte offset, its length and its token offset within the shard.
Tasks access the files through ``pyarrow.fs``, so the directory may be on any storage in ``ARROW_SCHEMES``. Arrow reads
its credentials from the executors' environment, not from the Hadoop configuration.
"""

import itertools
import math
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    left,
    lit,
    octet_length,
    xxhash64,
)

from tastegraph.functions.text import named
from tastegraph.llm.arrays import (
    SLICE_BYTES,
    as_blobs,
    as_lists,
    lengths_to_offsets,
    chunk_by_size,
    run_bounds,
    slice_batches,
)
from tastegraph.llm.frames import materialize_in_small_batches
from tastegraph.llm.token_ids import TokenizerFile
from tastegraph.sources import folders

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
DOCUMENT_HEADER_FORMAT = "<q?B"
DOCUMENT_HEADER_BYTES = struct.calcsize(DOCUMENT_HEADER_FORMAT)
INDEX_ENTRY_DTYPE = np.dtype([("offset", "<i8"), ("length", "<i8"), ("start", "<i8")])

# Standard CRC masking constant. Masking prevents data that embeds its own CRC from passing validation by accident.
MASK_DELTA = 0xA282EAD8

SHARD_TEXT_BYTES = 64 * 2**20

# Maps Spark URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def masked_checksum(data: bytes | memoryview) -> bytes:
    """Return the CRC-32 of the data, rotated right by 15 bits, plus ``MASK_DELTA``."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) % 2**32).to_bytes(
        CHECKSUM_BYTES, "little"
    )


def frame(payload: bytes) -> bytes:
    """Frame a payload as a record with a length prefix and checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def extract_payload(record: memoryview) -> memoryview:
    """Return the payload of a single record. Raises ``ValueError`` if the record is truncated or corrupt."""
    header_size = LENGTH_BYTES + CHECKSUM_BYTES
    payload = record[header_size:-CHECKSUM_BYTES]
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    if record[:header_size] != length + masked_checksum(length) or record[
        -CHECKSUM_BYTES:
    ] != masked_checksum(payload):
        raise ValueError("a record does not match its length or its checksums")
    return payload


def _record(doc_id: int | None, ids: np.ndarray) -> bytes:
    return frame(
        struct.pack(
            DOCUMENT_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )


def to_arrow_uri(path: str) -> str:
    """Convert a Spark URI to an Arrow URI. Raises ``ValueError`` if the scheme is unsupported."""
    scheme, _, rest = path.partition(":")
    if scheme.lower() not in ARROW_SCHEMES:
        raise ValueError(
            f"token records cannot be kept on {scheme}: use one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme.lower()]}:{quote(rest, safe='/:@')}"


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve the path as Spark does and return a fully qualified Arrow URI for use on any executor."""
    if all(urlsplit(path)[:2]):
        return to_arrow_uri(path.rstrip("/"))
    fs, hadoop_path = folders.get_fs_and_path(spark, path)
    return to_arrow_uri(fs.makeQualified(hadoop_path).toString())


def require_new_folder(spark: SparkSession, path: str) -> str:
    """Check that the path is on supported storage and does not exist yet, then return its Arrow URI."""
    uri = _resolve_uri(spark, path)
    folders.require_absent(spark, path)
    return uri


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, tokenizer: TokenizerFile, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Write a partition to per-attempt temporary files, then rename them. Task retries write identical bytes."""
    batches = slice_batches(batches, "text")
    if (first_batch := next(batches, None)) is None:
        return
    encoder = tokenizer.encoder()
    id_dtype = np.dtype("<u2" if max(encoder.highest_id, eos_id) < 2**16 else "<u4")
    fs, directory = FileSystem.from_uri(uri)
    shard = f"shard-{TaskContext.get().partitionId():07}"
    temp_prefix = f"{directory}/_{shard}-{uuid.uuid4().hex}"
    n_records = n_tokens = 0
    with fs.open_output_stream(
        f"{temp_prefix}.records"
    ) as records_file, fs.open_output_stream(f"{temp_prefix}.index") as index_file:
        for batch in itertools.chain([first_batch], batches):
            ids, counts = encoder.encode(batch["text"])
            ids, token_offsets = np.insert(
                ids.astype(id_dtype), np.cumsum(counts), eos_id
            ), lengths_to_offsets(counts + 1)
            records = [
                *map(
                    _record,
                    batch["doc_id"].to_pylist(),
                    np.split(ids, token_offsets[1:-1]),
                )
            ]
            entries = np.empty(len(records), INDEX_ENTRY_DTYPE)
            entries["length"] = [len(record) for record in records]
            entries["offset"] = (
                records_file.tell() + lengths_to_offsets(entries["length"])[:-1]
            )
            entries["start"] = n_tokens + token_offsets[:-1]
            records_file.write(b"".join(records))
            index_file.write(entries.tobytes())
            n_records, n_tokens = n_records + len(records), n_tokens + len(ids)
    for extension in ("records", "index"):
        fs.move(f"{temp_prefix}.{extension}", f"{directory}/{shard}.{extension}")
    yield pa.record_batch(
        {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
    )


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    eos_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    order_by: str = "doc_id",
) -> DataFrame:
    """Tokenize every ``(doc_id, text)`` row, append ``eos_id`` and write the records to a new directory.

    Returns the manifest, ``(shard, n_records, n_tokens, start)``. Null or empty text yields a record with only
    ``eos_id``. Rows are not deduplicated, so documents repeated in a data mix stay repeated. Records are sorted
    ascending by the integer column ``order_by``, then by id and text, with nulls last. Fails fast on unsupported storage.
    """
    spark = docs.sparkSession
    uri = require_new_folder(spark, path)
    fs, hadoop_path = folders.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)

    sort_key = named(order_by).cast("bigint").alias("turn")
    df = docs.select(
        sort_key, col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    total_bytes = (
        df.agg(F.sum(octet_length("text") + DOCUMENT_HEADER_BYTES)).first()[0] or 1
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / SLICE_BYTES)
    )
    sort_order = asc_nulls_last("turn"), asc_nulls_last("doc_id")
    shard_count = max(parallelism, math.ceil(total_bytes / shard_text_bytes))
    # Range partitioning collects a sample of the keys on the driver, so use only a prefix of the text.
    df = df.repartitionByRange(shard_count, *sort_order, left("text", lit(8)))
    shards = df.sortWithinPartitions(*sort_order, "text").mapInArrow(
        lambda batches: _write_shard(batches, uri, tokenizer, eos_id),
        "shard string, n_records bigint, n_tokens bigint",
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    materialize_in_small_batches(shards).frame.withColumn(
        "start", token_offset
    ).write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the shard manifest. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    if not folders.is_write_complete(spark, f"{path}/manifest"):
        raise FileNotFoundError(f"{path} is not a finished folder of token records")
    schema = "shard string, n_records bigint, n_tokens bigint, start bigint"
    return spark.read.schema(schema).parquet(f"{path}/manifest")


def _read_payloads(
    records_file: pa.NativeFile, entries: np.ndarray
) -> Iterator[memoryview]:
    """Yield the payload for each index entry, coalescing adjacent records into a single read."""
    offsets = lengths_to_offsets(entries["length"])
    for run_start, run_end in itertools.pairwise(
        run_bounds(entries["offset"] - offsets[:-1])
    ):
        run_offsets = (offsets[run_start : run_end + 1] - offsets[run_start]).tolist()
        data = memoryview(
            records_file.read_at(run_offsets[-1], entries["offset"][run_start])
        )
        yield from (
            extract_payload(data[start:stop])
            for start, stop in itertools.pairwise(run_offsets)
        )


def _read_shard(
    uri: str, shard: dict, seed: int | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    fs, directory = FileSystem.from_uri(uri)
    shard_prefix = f"{directory}/{shard['shard']}"
    with fs.open_input_file(f"{shard_prefix}.index") as index_file:
        entries = np.frombuffer(index_file.read(), INDEX_ENTRY_DTYPE)
    if len(entries) != shard["n_records"]:
        raise ValueError(
            f"{shard_prefix}.index lists {len(entries)} records instead of {shard['n_records']}"
        )
    if seed is not None:
        entries = entries[
            np.random.default_rng([seed, shard["start"]]).permutation(len(entries))
        ]
    with fs.open_input_file(f"{shard_prefix}.records") as records_file:
        for chunk in chunk_by_size(entries["length"], SLICE_BYTES):
            doc_ids, sequences = [], []
            for payload in _read_payloads(records_file, entries[chunk]):
                doc_id, has_id, bytes_per_token = struct.unpack_from(
                    DOCUMENT_HEADER_FORMAT, payload
                )
                doc_ids.append(doc_id if has_id else None)
                sequences.append(
                    np.frombuffer(
                        payload, f"<u{bytes_per_token}", offset=DOCUMENT_HEADER_BYTES
                    )
                )
            counts, ids = np.array([*map(len, sequences)]), np.concatenate(
                sequences
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": shard["start"] + entries["start"][chunk],
                    "n_tokens": counts,
                    "ids": (as_blobs if packed else as_lists)(
                        ids, lengths_to_offsets(counts)
                    ),
                }
            )


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None, packed: bool = False
) -> DataFrame:
    """Read records as ``(doc_id, start, n_tokens, ids)``, verifying both checksums. Uses one task per shard.

    ``start`` is the record's global token offset in write order. A ``seed`` deterministically shuffles the shards and
    the records within each. ``ids`` is an array, or a binary value of 32-bit integers if ``packed`` is set.
    """
    manifest = read_manifest(spark, path)
    uri = _resolve_uri(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(uri, shard, seed, packed)

    sort_key = col("shard") if seed is None else xxhash64(lit(seed), "shard")
    shards = manifest.repartitionByRange(
        max(1, manifest.count()), sort_key
    ).sortWithinPartitions(sort_key)
    ids_type = "binary" if packed else "array<int>"
    return shards.mapInArrow(
        read_shards, f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    )
