"""Compress vectors to one byte per subvector using product quantization (Jégou, Douze and Schmid, 2011).

Components are scaled and floored to integers, and each subspace's codebook is trained with k-means on all
vectors. The arithmetic is exact, so the result does not depend on how the rows are partitioned.

The vectors are never shuffled. Each block is indexed with one ``BallTree`` per subspace, which is checkpointed once
and reused in every iteration. An iteration sends the codebooks to the executors and collects only per-centroid sums.
Ids and passthrough columns are stored with their block, so attaching the codes needs no join.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, forall, greatest, size, struct
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from tastegraph.functions.numbers import is_finite
from tastegraph.functions.text import named
from tastegraph.llm.arrays import as_blobs, as_lists, decode_blobs, concat_ranges
from tastegraph.llm.ball_tree import BallTree, Codebook
from tastegraph.llm.frames import (
    with_small_arrow_batches,
    materialize_in_small_batches,
    deduplicate_by_id,
)
from tastegraph.sources.scratch import checkpoint_dataframe
from tastegraph.sources.tables import create_small_dataframe

SCALE = 1024
MAX_CODEBOOK_SIZE = 256

# Maximum number of vector components per block. Spark's Arrow batch size may make blocks smaller.
BLOCK_CELLS = 2**20

CODES_SCHEMA = "code binary, error bigint"
CODEBOOK_SCHEMA = "part int, entry int, scale double, components array<bigint>"


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Filter to non-null, finite embeddings and deduplicate by ``vec_id``, keeping the greatest row."""
    return deduplicate_by_id(vectors.filter(forall("embedding", is_finite)), "vec_id")


def _prepare_vectors(vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``(vec_id, embedding, kept)`` from ``get_valid_vectors``; ``kept`` is a struct of the id and ``keep`` columns."""
    passthrough_cols = [
        name
        for name in dict.fromkeys(["vec_id", *keep])
        if name not in ("code", "error")
    ]
    valid_vectors = get_valid_vectors(
        vectors.select(
            *map(named, dict.fromkeys(["vec_id", "embedding", *passthrough_cols]))
        )
    )
    return valid_vectors.select(
        "vec_id", "embedding", struct(*map(named, passthrough_cols)).alias("kept")
    )


def _to_integer_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: float
) -> np.ndarray:
    """Scale, floor and zero-pad the vectors into an integer array of shape ``(parts, len(vectors), width)``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros(len(vectors) * parts * width, np.int64)
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    padded[concat_ranges(np.arange(len(vectors)) * parts * width, lengths)] = np.floor(
        scale * values
    )
    return padded.reshape(len(vectors), parts, width).swapaxes(0, 1)


def _get_max_dimension(rows: DataFrame, scale: float) -> int:
    """Return the largest vector dimension. Raises ``ValueError`` if squared distances could overflow int64."""
    row_max_abs = greatest(array_max("embedding"), -array_min("embedding")).cast(
        "double"
    )
    max_dim, max_abs = rows.agg(F.max(size("embedding")), F.max(row_max_abs)).first()
    if max_dim and 2 * (scale * max_abs + 1) * math.sqrt(max_dim) >= math.sqrt(2**63):
        raise ValueError(
            f"a component of {max_abs} is too large for exact distances at a scale of {scale}"
        )
    return max_dim or 0


def _blocks(rows: DataFrame, parts: int, width: int, scale: float) -> DataFrame:
    """Checkpoint one row per block, with its passthrough columns (``kept``) and one ball tree per subspace."""
    rows_per_block = max(1, BLOCK_CELLS // (parts * width))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                batch.slice(start, rows_per_block)
                for start in range(0, len(batch), rows_per_block)
            ):
                trees = map(
                    BallTree.build,
                    _to_integer_subvectors(block["embedding"], parts, width, scale),
                )
                passthrough = pa.ListArray.from_arrays([0, len(block)], block["kept"])
                yield pa.record_batch(
                    {
                        "kept": passthrough,
                        "trees": [[tree.to_bytes() for tree in trees]],
                    }
                )

    schema = (
        StructType()
        .add("kept", ArrayType(rows.schema["kept"].dataType))
        .add("trees", ArrayType(BinaryType()))
    )
    return checkpoint_dataframe(
        rows.select("kept", "embedding").mapInArrow(build_blocks, schema)
    )


def _deserialize_trees(batch: pa.RecordBatch) -> Iterator[Iterator[BallTree]]:
    return (map(BallTree.from_bytes, trees.as_py()) for trees in batch["trees"])


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Run one k-means iteration: set each centroid to the floored mean of its assigned subvectors, if it has any."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codebooks = [*map(Codebook, entries)]
        block_totals = (
            np.stack([*map(BallTree.totals, trees, codebooks)])
            for batch in batches
            for trees in _deserialize_trees(batch)
        )
        totals = np.ravel(sum(block_totals))
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "value": totals[totals != 0]}
        )

    partial_sums = with_small_arrow_batches(
        blocks.select("trees").mapInArrow(
            compute_partial_sums, "place bigint, value bigint"
        )
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
    totals.flat[flat_indices.to_numpy()] = values.to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries)


def _assign_codes(blocks: DataFrame, entries: np.ndarray) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [*map(Codebook, entries)]
        for batch in batches:
            for passthrough, trees in zip(batch["kept"], _deserialize_trees(batch)):
                assignments, errors = zip(*map(BallTree.assign, trees, codebooks))
                offsets = np.arange(len(passthrough) + 1) * len(codebooks)
                codes = as_blobs(
                    np.column_stack(assignments).astype(np.uint8).ravel(), offsets
                )
                yield pa.record_batch(
                    {"kept": passthrough.values, "code": codes, "error": sum(errors)}
                )

    schema = StructType(
        [
            StructField("kept", blocks.schema["kept"].dataType.elementType),
            *StructType.fromDDL(CODES_SCHEMA),
        ]
    )
    return materialize_in_small_batches(
        blocks.mapInArrow(encode_blocks, schema).select("kept.*", "code", "error")
    ).frame


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by subspace, centroid and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: float = SCALE

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialized in order as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors as ``compress_vectors`` does. Raises ``ValueError`` if any exceeds the trained dimension."""
        rows, (parts, n_centroids, width) = (
            _prepare_vectors(vectors, keep),
            self.entries.shape,
        )
        if not n_centroids or _get_max_dimension(rows, self.scale) > parts * width:
            raise ValueError(
                f"these codebooks have {n_centroids} entries, for up to {parts * width} components"
            )
        return _assign_codes(_blocks(rows, parts, width, self.scale), self.entries)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Reconstruct ``(vec_id, embedding)`` from ``(vec_id, code)``, using the midpoint of each quantization bin."""
        centroids, (parts, _, width) = (
            self.entries + 0.5
        ) / self.scale, self.entries.shape

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = centroids[
                    np.arange(parts),
                    decode_blobs(batch["code"], np.uint8)[0].reshape(-1, parts),
                ]
                vectors = as_lists(
                    values.ravel(), np.arange(len(batch) + 1) * parts * width
                )
                yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})

        return codes.select("vec_id", "code").mapInArrow(
            decode_batches, "vec_id bigint, embedding array<double>"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a new Parquet table."""
        indices = np.ndindex(self.entries.shape[:2])
        create_small_dataframe(
            spark,
            [(*index, float(self.scale), self.entries[index]) for index in indices],
            CODEBOOK_SCHEMA,
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load codebooks written by ``save``."""
        rows = (
            spark.read.schema(CODEBOOK_SCHEMA)
            .parquet(path)
            .orderBy("part", "entry")
            .collect()
        )
        if not rows:
            raise ValueError(f"{path} holds no entries")
        last_row = rows[-1]
        return cls(
            np.array([row.components for row in rows]).reshape(
                last_row.part + 1, last_row.entry + 1, -1
            ),
            last_row.scale,
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_SIZE,
    rounds: int = 4,
    scale: float = SCALE,
    keep: Sequence[str] = (),
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks on all ``(vec_id, embedding)`` rows and return them with ``(vec_id, code, error)``.

    ``code`` has one byte per subvector: the index of its nearest centroid, the lowest on ties. ``error`` is the sum of
    squared distances. Centroids are initialized from the vectors with the lowest ids, so there are at most as many
    as there are vectors. The ``keep`` columns are passed through after the id, except any named ``code`` or ``error``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped; duplicate ids keep the greatest
    row. All vectors, including empty ones, are zero-padded to the maximum dimension rounded up to a multiple of ``parts``.
    Empty input yields no centroids or codes. Raises ``ValueError`` if components are too large for exact distances.
    """
    if parts < 1 or rounds < 0 or scale <= 0 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"there must be a part, 1 to {MAX_CODEBOOK_SIZE} entries, a positive scale and 0 or more rounds"
        )
    rows = _prepare_vectors(vectors, keep)
    width = max(1, math.ceil(_get_max_dimension(rows, scale) / parts))
    seed_vectors = (
        rows.drop("kept")
        .orderBy("vec_id")
        .limit(entries)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _to_integer_subvectors(seed_vectors, parts, width, scale)
    blocks = _blocks(rows, parts, width, scale)
    for _ in range(rounds if len(seed_vectors) else 0):
        centroids = _update_centroids(blocks, centroids)
    return Codebooks(centroids, scale), _assign_codes(blocks, centroids)
