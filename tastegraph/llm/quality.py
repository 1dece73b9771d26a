"""A document quality classifier trained on pairwise preferences (Bradley and Terry, 1952).

A document's strength is a weighted sum of its features, and the log-odds that one document is preferred to another
equal their difference in strength. The weights are therefore fitted by logistic regression on the feature differences
of preference pairs. Strengths are only relative, so the model ranks documents, and the quality threshold is set
separately as a quantile of the strengths across the corpus.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    floor,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tastegraph.functions.numbers import explode_buckets
from tastegraph.functions.text import named
from tastegraph.llm.arrays import as_blobs, decode_blobs, slice_batches
from tastegraph.llm.frames import (
    log2_sqrt,
    join_by_id,
    materialize_in_small_batches,
    deduplicate_by_id,
    add_exclusive_prefix_sum,
)
from tastegraph.llm.text_features import NUM_FEATURES, extract_text_features
from tastegraph.operators.joins import tiled_join
from tastegraph.sources.scratch import Stored, materialize
from tastegraph.sources.tables import create_small_dataframe

L2_PENALTY = 1e-4
MAX_ITERATIONS = 30

# Newton's method stops when the expected improvement falls below this fraction of the loss.
TOLERANCE = 0.01

# Strengths are clipped to this magnitude and binned at this resolution to bound the histogram size.
MAX_STRENGTH = 64.0
BINS_PER_UNIT = 1024

# The score of a document whose strength is exactly at the cutoff.
KEEP_THRESHOLD = 0.7


def _resolve_labels(labels: DataFrame) -> DataFrame:
    """Return ``(doc_id, is_good)`` for each labelled id, using the highest label if there are several."""
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col("quality").cast("int")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good"))


def _shuffle_within_class(labels: Stored, seed: int) -> DataFrame:
    """Add each id's one-based ``position`` within its shuffled class. Hash ranges are numbered in parallel."""
    hashed = labels.frame.withColumns(
        {"draw": xxhash64(lit(seed), "doc_id"), "one": lit(1)}
    )
    bucket = shiftright("draw", 64 - log2_sqrt(labels.rows))
    numbered = add_exclusive_prefix_sum(
        hashed, ["is_good"], bucket, ["draw", "doc_id"], "one"
    )
    return materialize(
        numbered.select("doc_id", "is_good", (col("before") + 1).alias("position"))
    ).frame


def preferences_from_labels(
    labels: DataFrame, pairs_per_doc: int = 1, seed: int = 0
) -> DataFrame:
    """Build ``(winner, loser)`` pairs from ``(doc_id, quality)`` rows, where quality 1 is preferred to quality 0.

    Both classes are shuffled and paired by position, cycling through the minority class as needed. Each majority-class
    document appears in ``pairs_per_doc`` pairs, so every label is used and the pair count grows linearly. Rows with
    nulls are dropped, an id with both labels is treated as good, and the result is empty if either class is missing.
    """
    resolved = materialize(_resolve_labels(labels), good=count_if("is_good"))
    shuffled = _shuffle_within_class(resolved, seed)
    n_minority = min(resolved.totals["good"], resolved.rows - resolved.totals["good"])
    is_majority = col("is_good") == (resolved.totals["good"] > n_minority)
    majority = shuffled.filter(is_majority).withColumn(
        "turn", explode_buckets(pairs_per_doc)
    )
    majority = majority.withColumn(
        "position",
        (col("position") * pairs_per_doc + col("turn")) % max(n_minority, 1) + 1,
    )
    minority = shuffled.filter(~is_majority).select(
        "position", col("doc_id").alias("rival")
    )
    joined = tiled_join(majority, minority, ["position"])
    pair = when(col("is_good"), array("doc_id", "rival")).otherwise(
        array("rival", "doc_id")
    )
    return joined.select(pair[0].alias("winner"), pair[1].alias("loser"))


def _packed(rows: np.ndarray) -> pa.Array:
    return as_blobs(
        rows.astype(np.float32).ravel(), np.arange(len(rows) + 1) * NUM_FEATURES
    )


def _unpack_features(blobs: pa.Array) -> np.ndarray:
    return (
        decode_blobs(blobs, np.float32)[0].reshape(-1, NUM_FEATURES).astype(np.float64)
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        features, has_words = extract_text_features(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "features": _packed(features)}
        ).filter(has_words)


def _subtract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "of_winner"):
        difference = _unpack_features(batch["of_winner"]) - _unpack_features(
            batch["of_loser"]
        )
        yield pa.record_batch(
            {"difference": _packed(difference), "times": batch["times"]}
        )


def _compute_pair_differences(docs: DataFrame, preferences: DataFrame) -> Stored:
    """Return ``(difference, times)`` for each distinct pair, extracting features only once per document."""
    pair_cols = [col(side).cast("bigint").alias(side) for side in ("winner", "loser")]
    pairs = materialize(
        preferences.groupBy(*pair_cols)
        .agg(F.count("*").alias("times"))
        .filter("winner <> loser")
    ).frame
    paired_ids = materialize(
        pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()
    )
    texts = join_by_id(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id"),
        paired_ids,
        "doc_id",
        "left_semi",
    )
    features = materialize_in_small_batches(
        texts.mapInArrow(_extract_features, "doc_id bigint, features binary")
    ).frame
    for side in ("winner", "loser"):
        pairs = tiled_join(pairs, features.toDF(side, f"of_{side}"), [side])
    differences = pairs.mapInArrow(
        _subtract_features, "difference binary, times bigint"
    )
    return materialize_in_small_batches(differences, pairs=F.sum("times"))


def _compute_loss_terms(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's logistic loss, gradient and Hessian upper triangle, in order, as ``(place, value)`` rows."""
    loss = 0.0
    gradient = np.zeros(NUM_FEATURES)
    hessian = np.zeros((NUM_FEATURES, NUM_FEATURES))
    for batch in slice_batches(batches, "difference"):
        differences = _unpack_features(batch["difference"])
        pair_counts = batch["times"].to_numpy()
        margin = differences @ weights
        error_prob = np.exp(-np.logaddexp(0, margin))
        loss += pair_counts @ np.logaddexp(0, -margin)
        gradient -= (pair_counts * error_prob) @ differences
        hessian += (
            differences.T * (pair_counts * error_prob * (1 - error_prob))
        ) @ differences
    values = np.concatenate([[loss], gradient, hessian[np.triu_indices(NUM_FEATURES)]])
    yield pa.record_batch({"place": np.arange(len(values)), "value": values})


def _compute_newton_step(
    differences: Stored, weights: np.ndarray, penalty: float
) -> tuple[float, np.ndarray, float]:
    """Compute the regularised mean loss, the Newton step and its expected loss reduction in one pass over all pairs."""
    terms = differences.frame.mapInArrow(
        lambda batches: _compute_loss_terms(batches, weights),
        "place bigint, value double",
    )
    sums = (
        terms.groupBy("place")
        .sum("value")
        .toArrow()
        .sort_by("place")
        .column(1)
        .to_numpy()
    )
    [loss], gradient, upper_triangle = np.split(
        sums / differences.totals["pairs"], [1, 1 + NUM_FEATURES]
    )
    hessian = np.zeros((NUM_FEATURES, NUM_FEATURES))
    hessian[np.triu_indices(NUM_FEATURES)] = hessian.T[
        np.triu_indices(NUM_FEATURES)
    ] = upper_triangle
    gradient = gradient + penalty * weights
    step = np.linalg.solve(hessian + penalty * np.eye(NUM_FEATURES), -gradient)
    return loss + penalty * (weights @ weights) / 2, step, -(gradient @ step) / 2


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranking model with one weight per feature from ``extract_text_features``."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, preferences: DataFrame, penalty: float = L2_PENALTY
    ) -> Self:
        """Fit the model on ``(winner, loser)`` id pairs and their ``(doc_id, text)`` rows using Newton's method.

        Each iteration aggregates the loss and its derivatives per partition, so only those sums are shuffled. Pairs are
        weighted by their frequency. Pairs with a null id, identical ids, an unknown id or a text without words are
        dropped, and all weights are 0 if no pairs remain. Duplicate document ids resolve to the maximum text value.
        """
        if penalty <= 0:
            raise ValueError(
                "the penalty must be positive, or pairs that all agree would have no best fit"
            )
        differences = _compute_pair_differences(docs, preferences)
        weights = np.zeros(NUM_FEATURES)
        step = np.zeros(NUM_FEATURES)
        best_loss = math.inf
        for _ in range(MAX_ITERATIONS if differences.rows else 0):
            loss, next_step, expected_reduction = _compute_newton_step(
                differences, weights + step, penalty
            )
            if loss > best_loss:
                step = step / 2
                continue
            weights = weights + step
            step = next_step
            best_loss = loss
            if expected_reduction < TOLERANCE * loss:
                return cls(weights + step)
        return cls(weights)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a new Parquet table."""
        create_small_dataframe(
            spark, list(enumerate(self.weights.tolist())), "feature int, weight double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from the Parquet table written by ``save``."""
        return cls(
            spark.read.parquet(path).toArrow().sort_by("feature")["weight"].to_numpy()
        )

    def rank(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Score each row's full ``text`` and return a scratch table with the ``keep`` columns and ``strength``.

        Text that is null or has no words gets the minimum strength. Rows are scored independently, so null and
        duplicate ids are preserved, and identical texts get the same strength.
        """
        weights = self.weights
        passthrough_cols = [named(name) for name in keep if name != "strength"]

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                features, has_words = extract_text_features(batch["text"])
                strength = np.where(
                    has_words,
                    (features * weights).sum(axis=1).clip(-MAX_STRENGTH, MAX_STRENGTH),
                    -MAX_STRENGTH,
                )
                yield pa.record_batch({"kept": batch["kept"], "strength": strength})

        inputs = docs.select(struct(*passthrough_cols).alias("kept"), "text")
        scored = inputs.mapInArrow(
            score_batches, StructType([inputs.schema["kept"]]).add("strength", "double")
        )
        return materialize_in_small_batches(scored.select("kept.*", "strength")).frame


def _build_strength_histogram(
    ranked: DataFrame, **counts: Column
) -> dict[str, np.ndarray]:
    """Return the non-empty strength bins in ascending order, with the number of ``rows`` and ``counts`` for each."""
    bins = ranked.groupBy(floor(col("strength") * BINS_PER_UNIT).alias("step"))
    table = bins.agg(
        F.count("*").alias("rows"),
        *(count.alias(name) for name, count in counts.items()),
    ).toArrow()
    return {
        name: column.to_numpy()
        for name, column in zip(table.column_names, table.sort_by("step").columns)
    }


def find_best_drop_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all ``(doc_id, strength)`` rows to drop that misclassifies the fewest labelled rows.

    Ties are broken by the widest strength gap at the cutoff. Returns 0 if there are no labels.
    """
    joined = ranked.select("doc_id", "strength").join(
        _resolve_labels(labels), "doc_id", "left"
    )
    histogram = _build_strength_histogram(
        joined, good=count_if("is_good"), bad=count_if(~col("is_good"))
    )
    if not histogram["bad"].any():
        return 0.0
    errors = np.concatenate([[0], np.cumsum(histogram["good"] - histogram["bad"])])
    is_empty_text = histogram["step"] == -MAX_STRENGTH * BINS_PER_UNIT
    gaps = np.concatenate([[0], np.diff(histogram["step"]) * ~is_empty_text[:-1], [0]])
    return float(
        histogram["rows"][: np.lexsort((-gaps, errors))[0]].sum()
        / histogram["rows"].sum()
    )


def strength_quantile(ranked: DataFrame, share: float) -> float:
    """Return the strength cutoff below which ``share`` of all rows fall, midway between adjacent non-empty bins.

    Uses a histogram of all rows with bin width ``1 / BINS_PER_UNIT``. Rows tied at the quantile stay above the cutoff,
    and texts without words always fall below it.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    histogram = _build_strength_histogram(ranked)
    if not len(histogram["step"]):
        return 0.0
    cutoff_idx = np.searchsorted(
        np.cumsum(histogram["rows"]) / histogram["rows"].sum(), share, "right"
    )
    bins = [
        histogram["step"][0] - BINS_PER_UNIT,
        *histogram["step"],
        histogram["step"][-1] + BINS_PER_UNIT,
    ]
    return (
        max(
            float(bins[cutoff_idx] + 1 + bins[cutoff_idx + 1]) / 2,
            1 - MAX_STRENGTH * BINS_PER_UNIT,
        )
        / BINS_PER_UNIT
    )


def apply_quality_threshold(ranked: DataFrame, drop_share: float) -> DataFrame:
    """Add ``score`` and ``is_kept``, which is false for the lowest-ranked ``drop_share`` of rows.

    The score is the probability of being preferred to a hypothetical baseline document, calibrated so that a document
    exactly at the cutoff scores ``KEEP_THRESHOLD``. Empty input produces empty output.
    """
    baseline_strength = strength_quantile(ranked, drop_share) - math.log(
        KEEP_THRESHOLD / (1 - KEEP_THRESHOLD)
    )
    scored = ranked.withColumn(
        "score", 1 / (1 + exp(baseline_strength - col("strength")))
    )
    return scored.withColumn("is_kept", col("score") >= KEEP_THRESHOLD)
