"""Find near-duplicate vectors with cross-polytope LSH (Andoni et al., 2015) and verify them exactly.

Each hash rotates a vector with sign flips and fast Hadamard transforms and returns the nearest signed axis. Several
hashes form a table's bucket key. A vector has one home bucket per table and also probes the next closest buckets.
Real embeddings share a common direction, which skews bucket sizes, so the number of hashes is tuned on a sample.

A cluster of near duplicates has a quadratic number of links. However, vectors within half the threshold angle of a
common centre form a clique, so their links can be counted with a single cosine similarity per member.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from tastegraph.functions.numbers import (
    hash_bucket,
    explode_buckets,
    is_finite,
    unit_hash,
)
from tastegraph.llm.arrays import as_lists, chunk_by_size, run_bounds, sorted_distinct
from tastegraph.llm.components import to_star_edges, connected_components
from tastegraph.llm.frames import (
    apply_to_groups,
    find_duplicate_groups,
    fingerprint,
    estimate_group_count,
    join_by_id,
    deduplicate_by_id,
)
from tastegraph.operators.joins import lookup_join
from tastegraph.session import task_rows
from tastegraph.sources.scratch import (
    Stored,
    materialize,
    save_table,
    new_scratch_path,
    scratch_scope,
)
from tastegraph.sources.tables import create_small_dataframe

# Each hash uses this many rotated coordinates, so it behaves the same for vectors of any dimension.
AXES = 64
TRANSFORMS_PER_ROTATION = 3
RUNNER_UP_PROBES = 2

# With this many buckets per vector, unrelated vectors rarely collide.
BUCKETS_PER_VECTOR = 32
TRIAL_PAIRS = 2000

# Number of vectors collected to estimate the similarity of unrelated pairs. Only used to choose the number of hashes.
SAMPLE_VECTORS = 1024

# Hashes are added while a probe yields more than MAX_FALSE_CANDIDATES chance collisions. If another hash removes few
# of them, the saving must outweigh the extra tables, costed at COSINES_PER_PROBE similarity computations per probe.
MAX_FALSE_CANDIDATES = 12
COSINES_PER_PROBE = 512

# Number of hash bits kept in a bucket key, leaving room for the table index.
BUCKET_BITS = 48

# Chunk sizes: values rotated at a time, and similarities computed before their links are reduced.
ROTATED_CELLS = 2**18
COMPARED_CELLS = 2**19

# Safety margin on clique membership, so that rounding errors cannot admit a pair below the threshold.
CLIQUE_MARGIN = 1e-9

BUCKET_KEY = ["dimension", "bucket"]
TILE_KEY = [*BUCKET_KEY, "low_part", "high_part"]
PROBES_SCHEMA = "vec_id bigint, dimension int, bucket bigint, is_home boolean"
LINKS_SCHEMA = "vec_id bigint, links bigint, parent bigint"


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        even = columns[0::2]
        odd = columns[1::2]
        columns = np.empty_like(columns)
        np.add(even, odd, out=columns[:half])
        np.subtract(even, odd, out=columns[half:])
    return columns


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _estimate_collision_probability(cosines: np.ndarray) -> np.ndarray:
    """Estimate one hash's collision probability at each cosine similarity by interpolating Monte Carlo trials."""
    base, noise = np.random.default_rng(0).normal(size=(2, 4 * TRIAL_PAIRS, AXES))
    cosine_grid = np.cos(np.linspace(np.pi / 2, 0, 13))
    perturbed = (
        cosine * base + np.sqrt(1 - cosine**2) * noise for cosine in cosine_grid
    )
    hashes = np.array(
        [np.hstack([vectors, -vectors]).argmax(axis=1) for vectors in perturbed]
    )
    return np.exp(
        np.interp(cosines, cosine_grid, np.log(np.mean(hashes == hashes[-1], axis=1)))
    )


def _choose_hash_count(
    sample: Sequence[np.ndarray], vectors: int, threshold: float, num_hashes: int
) -> int:
    """Increase the hash count while it saves enough comparisons, based on the sample's similarity distribution."""
    bin_edges = np.linspace(-1, threshold, 201)
    pair_counts = sum(
        (np.histogram(matrix @ matrix.T, bin_edges)[0] for matrix in sample),
        np.zeros(len(bin_edges) - 1),
    )
    *bin_probs, threshold_prob = _estimate_collision_probability(
        np.append((bin_edges[:-1] + bin_edges[1:]) / 2, threshold)
    )
    pairs_per_vector = pair_counts * vectors / max(sum(map(len, sample)), 1) ** 2
    while True:
        collisions, next_collisions = (
            pairs_per_vector @ np.power(bin_probs, n)
            for n in (num_hashes, num_hashes + 1)
        )
        has_large_saving = (
            collisions > MAX_FALSE_CANDIDATES
            and next_collisions / threshold_prob < 0.6 * collisions
        )
        if not has_large_saving and (
            COSINES_PER_PROBE + next_collisions
        ) / threshold_prob >= 0.99 * (COSINES_PER_PROBE + collisions):
            return num_hashes
        num_hashes += 1


@dataclass(frozen=True)
class CrossPolytope:
    """An LSH family with ``tables`` hash tables, each combining ``hashes`` hashes and probing ``probes`` buckets."""

    tables: int
    hashes: int
    probes: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            self.tables < 1
            or not 1 <= self.probes <= 1 + RUNNER_UP_PROBES * self.hashes
        ):
            raise ValueError(
                f"there must be a table, and 1 to {1 + RUNNER_UP_PROBES * self.hashes} probes"
            )

    @classmethod
    def tuned(
        cls,
        vectors: int,
        threshold: float,
        recall: float,
        sample: Sequence[np.ndarray] = (),
    ) -> "CrossPolytope":
        """Choose enough hashes to separate this many vectors, and enough tables to reach ``recall`` at the threshold.

        ``sample`` holds one matrix of sampled unit vectors per dimension. Single-table recall is estimated on random
        pairs at the threshold; the rotations make all such pairs equivalent, regardless of the data distribution.
        """
        min_hashes = max(
            2, math.ceil(math.log(BUCKETS_PER_VECTOR * max(vectors, 1), 2 * AXES))
        )
        family = cls(1, _choose_hash_count(sample, vectors, threshold, min_hashes))
        base, noise = map(
            _normalize_rows,
            np.random.default_rng(0).normal(size=(2, TRIAL_PAIRS, 4 * AXES)),
        )
        noise = _normalize_rows(
            noise - base * (base * noise).sum(axis=1, keepdims=True)
        )
        perturbed = threshold * base + math.sqrt(1 - threshold**2) * noise
        a = family.buckets(base)[:, 0]
        b = family.buckets(perturbed)[:, 0]
        miss_rate = np.clip(
            np.mean(~(_probes_home_bucket(a, b) | _probes_home_bucket(b, a))),
            1 / TRIAL_PAIRS,
            1 - 1 / TRIAL_PAIRS,
        )
        return replace(family, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table, home bucket first. ``bucket % tables`` gives the table."""
        width = max(AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        num_coords = self.tables * self.hashes * AXES
        shape = TRANSFORMS_PER_ROTATION, width, math.ceil(num_coords / width), 1
        sign_flips = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        bucket_chunks = []
        for chunk in chunk_by_size(
            np.full(len(unit_vectors), max(num_coords, width)), ROTATED_CELLS
        ):
            rotated = np.zeros((width, 1, chunk.stop - chunk.start), np.float32)
            rotated[: unit_vectors.shape[1], 0] = unit_vectors[chunk].T
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            coordinates = rotated.T.reshape(rotated.shape[2], -1)[:, :num_coords]
            bucket_chunks.append(
                self._nearest_corners(
                    coordinates.reshape(-1, self.tables, self.hashes, AXES)
                )
            )
        return (
            np.concatenate(bucket_chunks) % 2**BUCKET_BITS * self.tables
            + np.arange(self.tables)[:, None]
        )

    def _nearest_corners(self, coordinates: np.ndarray) -> np.ndarray:
        axes = np.argsort(-np.abs(coordinates), axis=-1)[..., : 1 + RUNNER_UP_PROBES]
        values = np.take_along_axis(coordinates, axes, axis=-1)
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**BUCKET_BITS, size=(self.hashes, 1)
            )
            | 1
        )
        hash_terms = (2 * axes + (values < 0)) * multipliers
        home_bucket = hash_terms[..., 0].sum(axis=-1, keepdims=True)
        deltas = (hash_terms[..., 1:] - hash_terms[..., :1]).reshape(
            len(home_bucket), self.tables, -1
        )
        margins = (np.abs(values[..., :1]) - np.abs(values[..., 1:])).reshape(
            deltas.shape
        )
        probe_order = np.argsort(margins, axis=-1, kind="stable")[
            ..., : self.probes - 1
        ]
        return np.concatenate(
            [
                home_bucket,
                home_bucket + np.take_along_axis(deltas, probe_order, axis=-1),
            ],
            axis=-1,
        )


def _probes_home_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return whether each query probes its candidate's home bucket, given their buckets in one table."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector dimension, yielding the rows and their matrix of unit vectors."""
    for batch in batches:
        for dimension in batch["dimension"].unique():
            rows = batch.filter(pc.equal(batch["dimension"], dimension))
            yield rows, _normalize_rows(
                rows["embedding"].flatten().to_numpy().reshape(len(rows), -1)
            )


def _generate_probes(
    batches: Iterator[pa.RecordBatch], family: CrossPolytope
) -> Iterator[pa.RecordBatch]:
    """Yield ``PROBES_SCHEMA`` batches with one row for each bucket that a vector probes."""
    probes_per_vector = family.tables * family.probes
    for rows, unit_vectors in _group_by_dimension(batches):
        for chunk in chunk_by_size(
            np.full(len(rows), probes_per_vector), COMPARED_CELLS
        ):
            buckets = family.buckets(unit_vectors[chunk]).ravel()
            probes = rows.select(["vec_id", "dimension"])[chunk].take(
                np.arange(len(buckets)) // probes_per_vector
            )
            is_home = np.arange(len(buckets)) % family.probes == 0
            yield probes.append_column("bucket", pa.array(buckets)).append_column(
                "is_home", pa.array(is_home)
            )


def _normalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, unit_vectors in _group_by_dimension(batches):
        unit_column = as_lists(
            unit_vectors.ravel(), np.arange(len(rows) + 1) * unit_vectors.shape[1]
        )
        yield rows.drop_columns("embedding").append_column("unit", unit_column)


def _find_cliques(
    vectors: DataFrame, hot_probes: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(vec_id, links, parent)`` per clique member: its link count in the clique and the clique's minimum id.

    Vectors are clustered by the largest bucket they probe, and those close enough to a centroid form its clique.
    Some near duplicates miss the bucket the others share, so each vector first tries the largest overlapping cluster.
    """
    largest_buckets = materialize(
        hot_probes.groupBy("vec_id").agg(F.max(struct("size", "bucket")).alias("crowd"))
    ).frame
    preferred_buckets = (
        hot_probes.join(largest_buckets, "vec_id")
        .groupBy(*BUCKET_KEY)
        .agg(F.max("crowd")["bucket"].alias("lead"))
    )
    clusters = vectors.join(largest_buckets, "vec_id").select(
        "vec_id", "copies", "dimension", "crowd.bucket", "embedding"
    )
    schema = (
        "vec_id bigint, copies bigint, dimension int, bucket bigint, unit array<double>"
    )
    clusters = materialize(clusters.mapInArrow(_normalize_batches, schema)).frame

    coordinates = clusters.select(
        *BUCKET_KEY, posexplode("unit").alias("axis", "value")
    )
    sums = coordinates.groupBy(*BUCKET_KEY, "axis").agg(F.sum("value").alias("value"))
    centroids = sums.groupBy(*BUCKET_KEY).agg(
        sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"),
        sqrt(F.sum(col("value") * col("value"))).alias("length"),
    )
    dot = aggregate(
        zip_with("unit", "centre", lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
    in_clique = dot > (math.sqrt((1 + threshold) / 2) + CLIQUE_MARGIN) * col("length")
    candidates = lookup_join(clusters, preferred_buckets, BUCKET_KEY).withColumn(
        "bucket", explode(array_distinct(array("lead", "bucket")))
    )
    matches = (
        lookup_join(candidates, centroids, BUCKET_KEY)
        .filter(in_clique)
        .groupBy("vec_id", "copies", "dimension")
    )
    members = materialize(
        matches.agg(max_by("bucket", col("bucket") == col("lead")).alias("bucket"))
    ).frame

    cliques = members.groupBy(*BUCKET_KEY).agg(
        F.min("vec_id").alias("parent"), F.sum("copies").alias("members")
    )
    link_count = (col("members") - col("copies")).alias("links")
    return materialize(
        lookup_join(members, cliques, BUCKET_KEY).select("vec_id", link_count, "parent")
    ).frame


def _is_first_collision(
    buckets: np.ndarray, queries: np.ndarray, candidates: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Return whether each pair has no collision in any table before the given one."""
    is_first = np.ones(len(table), dtype=bool)
    for earlier_table in range(table.max(initial=0)):
        pairs = np.flatnonzero(is_first & (table > earlier_table))
        a = buckets[queries[pairs], earlier_table]
        b = buckets[candidates[pairs], earlier_table]
        is_first[pairs] = ~(_probes_home_bucket(a, b) | _probes_home_bucket(b, a))
    return is_first


def _verify_tiles(tiles: pa.Table, family: CrossPolytope, threshold: float) -> pa.Table:
    """Verify candidate pairs in these tiles and return link counts and star edges as ``(vec_id, links, parent)``.

    A pair can collide in many buckets. It is counted only in the first table where it collides, and only once if both
    vectors probe each other. Pairs within a clique are already counted. The few linked vectors are rehashed to
    deduplicate pairs, which is cheaper than shuffling every vector's buckets.
    """
    tiles = tiles.sort_by([(name, "ascending") for name in TILE_KEY]).combine_chunks()
    ids, copies, clique, bucket = (
        tiles[name].to_numpy() for name in ("vec_id", "copies", "clique", "bucket")
    )
    is_home = tiles["is_home"].to_numpy()
    is_diagonal = pc.equal(tiles["low_part"], tiles["high_part"]).to_numpy()
    is_low = pc.equal(tiles["part"], tiles["low_part"]).to_numpy()
    _, first_rows, vector_idx = np.unique(ids, return_index=True, return_inverse=True)
    buckets = np.zeros((len(first_rows), family.tables, family.probes), np.int64)
    is_hashed = np.zeros(len(first_rows), dtype=bool)
    vectors = tiles["embedding"].chunk(0)
    values = vectors.values.to_numpy()
    offsets = vectors.offsets.to_numpy()

    def find_similar_pairs(start: int, stop: int) -> np.ndarray:
        rows = np.arange(start, stop)
        unit_vectors = _normalize_rows(
            values[offsets[start] : offsets[stop]].reshape(len(rows), -1)
        )

        def compare(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
            candidates = targets[is_home[targets]]
            i, j = np.nonzero(
                unit_vectors[queries - start] @ unit_vectors[candidates - start].T
                >= threshold
            )
            return np.stack([queries[i], candidates[j]])

        if is_diagonal[start]:
            return compare(rows, rows)
        low = rows[is_low[rows]]
        high = rows[~is_low[rows]]
        return np.hstack([compare(low, high), compare(high, low)])

    def ensure_hashed(indices: np.ndarray) -> None:
        unhashed = sorted_distinct(indices[~is_hashed[indices]])
        for rows, unit_vectors in _group_by_dimension(
            tiles.take(first_rows[unhashed])
            .append_column("number", [unhashed])
            .to_batches()
        ):
            buckets[rows["number"].to_numpy()] = family.buckets(unit_vectors)
        is_hashed[unhashed] = True

    bounds = run_bounds(*(tiles[name].to_numpy() for name in TILE_KEY))
    link_counts = np.zeros(len(tiles), np.int64)
    parent = ids.copy()
    for chunk in chunk_by_size(np.diff(bounds) ** 2, COMPARED_CELLS):
        a, b = pairs = np.hstack(
            [*map(find_similar_pairs, bounds[chunk], bounds[1:][chunk])]
        )
        a, b = pairs = pairs[:, clique[a] != clique[b]]
        ensure_hashed(vector_idx[pairs.ravel()])
        a, b = pairs = pairs[
            :,
            _is_first_collision(
                buckets, vector_idx[a], vector_idx[b], bucket[a] % family.tables
            ),
        ]
        table = bucket[a] % family.tables
        a, b = pairs[
            :,
            (ids[a] < ids[b])
            | ~_probes_home_bucket(
                buckets[vector_idx[b], table], buckets[vector_idx[a], table]
            ),
        ]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        children, roots = to_star_edges(a, b)
        parent[children] = ids[roots]
    return pa.table({"vec_id": ids, "links": link_counts, "parent": parent}).filter(
        link_counts > 0
    )


def _plan_bucket_tiles(
    shared: DataFrame, clique_probes: DataFrame, rows_per_part: int
) -> Stored:
    """Return ``(dimension, bucket, core, outer_parts, parts, tile_rows)`` for buckets with pairs to verify.

    A bucket's ``core`` is its largest clique. Non-core vectors fill the first ``outer_parts`` partitions, and the core
    fills the rest.
    """
    counts = clique_probes.groupBy(*BUCKET_KEY, "clique").count()
    cores = counts.groupBy(*BUCKET_KEY).agg(
        F.max(struct("count", "clique")).alias("largest")
    )
    core_size = coalesce("largest.count", lit(0))
    outer_size = col("size") - core_size
    outer_parts = ceil(outer_size / rows_per_part)
    parts = outer_parts + ceil(core_size / rows_per_part)
    columns = {
        "core": col("largest.clique"),
        "outer_parts": outer_parts,
        "parts": parts,
    }
    layout = (
        shared.join(cores, BUCKET_KEY, "left")
        .filter(outer_size > 0)
        .withColumns(columns)
    )
    layout = layout.select(
        *BUCKET_KEY,
        *columns,
        (outer_size * parts + core_size * outer_parts).alias("tile_rows"),
    )
    return materialize(layout, tile_rows=F.sum("tile_rows"))


def _tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members and form a tile for every pair of partitions, except core-core pairs."""
    in_core = col("clique") == col("core")
    outer_parts = col("outer_parts")
    parts = col("parts")
    core_part = outer_parts + hash_bucket(parts - outer_parts, "vec_id")
    partitioned = members.withColumn(
        "part", when(in_core, core_part).otherwise(hash_bucket(outer_parts, "vec_id"))
    )
    tiles = partitioned.withColumn(
        "other", explode_buckets(when(in_core, outer_parts).otherwise(parts))
    )
    tiles = tiles.withColumns(
        {"low_part": least("part", "other"), "high_part": greatest("part", "other")}
    )
    return tiles.drop("core", "outer_parts", "parts", "other")


def _search(distinct: Stored, family: CrossPolytope, threshold: float) -> DataFrame:
    """Verify pairs within each bucket. Ids are shuffled to all buckets, vectors only to those with candidate pairs."""
    spark = distinct.frame.sparkSession
    rows_per_part = max(1, math.isqrt(task_rows(spark)) // 4)
    is_hot = col("size") > rows_per_part
    probes = materialize(
        distinct.frame.mapInArrow(
            lambda batches: _generate_probes(batches, family), PROBES_SCHEMA
        )
    ).frame
    bucket_sizes = probes.groupBy(*BUCKET_KEY).agg(
        count("*").alias("size"), bool_or("is_home").alias("is_inhabited")
    )
    shared_buckets = bucket_sizes.filter(
        col("is_inhabited") & (col("size") > 1)
    ).select(*BUCKET_KEY, "size")
    shared_buckets = materialize(shared_buckets, crowded=count_if(is_hot))

    clique_links = create_small_dataframe(spark, [], LINKS_SCHEMA)
    if shared_buckets.totals["crowded"]:
        clique_links = _find_cliques(
            distinct.frame,
            lookup_join(probes, shared_buckets.frame.filter(is_hot), BUCKET_KEY),
            threshold,
        )
    cliques = clique_links.select("vec_id", col("parent").alias("clique"))
    layout = _plan_bucket_tiles(
        shared_buckets.frame, probes.join(cliques, "vec_id"), rows_per_part
    )

    vectors = distinct.frame.join(cliques, "vec_id", "left").withColumn(
        "clique", coalesce("clique", "vec_id")
    )
    members = probes.join(layout.frame.drop("tile_rows"), BUCKET_KEY).join(
        vectors.drop("dimension"), "vec_id"
    )
    num_groups = estimate_group_count(
        spark, (layout.totals["tile_rows"] or 0) * distinct.size / max(distinct.rows, 1)
    )
    tiles = _tiles(members).withColumn("group", hash_bucket(num_groups, *TILE_KEY))
    tile_links = apply_to_groups(
        tiles,
        "group",
        num_groups,
        lambda group: _verify_tiles(group, family, threshold),
        LINKS_SCHEMA,
    )
    return tile_links.union(clique_links)


def _sample_unit_vectors(distinct: Stored) -> list[np.ndarray]:
    """Sample up to ``SAMPLE_VECTORS`` unit vectors by id hash, returning one matrix per dimension."""
    sampled = distinct.frame.filter(
        unit_hash("vec_id") * distinct.rows < 2 * SAMPLE_VECTORS
    )
    rows = sampled.orderBy(unit_hash("vec_id")).limit(SAMPLE_VECTORS).toArrow()
    return [
        unit_vectors
        for _, unit_vectors in _group_by_dimension(rows.combine_chunks().to_batches())
    ]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    family: CrossPolytope | None = None,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every ``(vec_id, embedding)`` row.

    Two vectors are linked if they share a bucket and their double-precision cosine similarity reaches the threshold.
    Unless ``family`` is given, a pair at the threshold collides with probability about ``recall``, and more similar
    pairs with higher probability. The minimum id of each connected component is kept. Identical vectors are searched
    once, and links are counted and contracted into stars within each task, so pairs are never materialized as rows.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Rows with a null id are dropped, and duplicate ids keep the embedding that sorts last.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    spark = vectors.sparkSession
    path = new_scratch_path(spark, "vector-classes")
    with scratch_scope(spark):
        rows = deduplicate_by_id(vectors.select("vec_id", "embedding"), "vec_id")
        valid_rows = rows.filter(
            forall("embedding", is_finite)
            & exists("embedding", lambda value: value != 0)
        )
        fingerprints = materialize(
            valid_rows.select("vec_id", *fingerprint("embedding"))
        )
        duplicate_groups = find_duplicate_groups(fingerprints.frame, "vec_id")
        canonical_id = coalesce("original", "vec_id")
        copies = coalesce("copies", lit(1))
        distinct = join_by_id(valid_rows, duplicate_groups, "vec_id", "left").filter(
            canonical_id == col("vec_id")
        )
        dimension = size("embedding").alias("dimension")
        distinct = materialize(
            distinct.select("vec_id", copies.alias("copies"), "embedding", dimension)
        )

        family = family or CrossPolytope.tuned(
            distinct.rows, threshold, recall, _sample_unit_vectors(distinct)
        )
        links = materialize(_search(distinct, family, threshold)).frame

        link_counts = materialize(
            links.groupBy(col("vec_id").alias("id")).agg(F.sum("links").alias("links"))
        ).frame
        components = connected_components(links.select("vec_id", "parent").distinct())
        all_ids = (
            rows.select("vec_id")
            .join(duplicate_groups.frame, "vec_id", "left")
            .withColumn("id", canonical_id)
        )
        component = coalesce("component_id", "id")
        result = (
            all_ids.join(link_counts, "id", "left")
            .join(components, "id", "left")
            .select(
                "vec_id",
                (coalesce("links", lit(0)) + copies - 1).alias("n_links"),
                component.alias("component_id"),
                (component == col("vec_id")).alias("kept"),
            )
        )
        return save_table(result, path).frame
