"""PageRank over a ``Graph``. With F(v) the rank that v receives through its in-links, one step is:

==========  =============================================  ======================================================
plain       ``F(v)``                                       rank on dead ends is lost
damped      ``(1 - beta) F(v) + beta r(v)``                stops oscillation; dead ends and spider traps remain
teleport    ``(1 - beta) (F(v) + m e(v)) + beta e(v)``     restarts from e; m is the rank on dead ends
==========  =============================================  ======================================================

Each variant is precomputed as a table of weighted transitions, so every step is one join and one sum. Several rank
vectors can be iterated together as the columns, or *lanes*, of one table. Graphs that need multiple tasks run the
same steps with a ``BlockWalk`` instead, which shuffles far less data.
"""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tastegraph.functions.numbers import is_finite, coalesce_zero, round_half_even
from tastegraph.operators.block_walk import (
    BlockWalk,
    block_walk,
    make_lane,
    run_shared_walk,
)
from tastegraph.operators.graph import RESERVED_ID, Graph, is_dead_end, with_pages
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.link_blocks import should_use_blocks
from tastegraph.operators.propagation import Propagation, GraphShape, propagation
from tastegraph.operators.rank_steps import DEFAULT_BETA, Damping, dedupe_ranks
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized
from tastegraph.sources.tables import create_small_dataframe

DEFAULT_ITERATIONS = 30
RANK = "page_rank"

# Virtual node holding the rank that has just teleported; see ``compute_teleporting_ranks``.
TELEPORT_POOL_ID = RESERVED_ID

STEPS_PER_CHECK = 4
TOPICS_PER_PASS = 8

StepCallback = Callable[[int, DataFrame], None]


def _weight(lane: str) -> str:
    return f"{lane}_weight"


class _Walk:
    """Applies transitions ``(src, dst, <lane>_weight...)`` to vectors ``(id, <lane>...)``. Missing rows count as 0.

    For transitions with teleportation, ``restart`` is the distribution of the pool's rank across pages.
    """

    def __init__(
        self,
        transitions: Propagation,
        lanes: Sequence[str],
        digits: int | None = None,
        restart: DataFrame | None = None,
    ):
        self._moves = transitions
        self._lanes = lanes
        self._restart = restart
        self._arrival = col("dst").alias("id")
        self._sums = [
            round_half_even(F.sum(col(_weight(lane)) * col(lane)), digits).alias(lane)
            for lane in lanes
        ]

    def _step(self, vector: DataFrame) -> DataFrame:
        return self._moves.send(vector).groupBy(self._arrival).agg(*self._sums)

    def run(
        self,
        vector: DataFrame,
        steps: int,
        save: bool = True,
        on_step: StepCallback | None = None,
    ) -> DataFrame:
        """Run ``steps`` iterations, checkpointing the last one if ``save`` is set."""
        for step in range(1, steps + 1):
            vector = self._moves.settle(self._step(vector), last=save and step == steps)
            if on_step:
                on_step(step, vector)
        return vector

    def measured_step(
        self, vector: DataFrame, after: int = 0
    ) -> tuple[DataFrame, dict[str, float]]:
        """Run ``after`` steps, then one checkpointed step, and return its vector and its L1 change per lane."""
        vector = self.run(vector, after, save=False)
        previous = vector.withColumnsRenamed(
            {lane: f"{lane}_before" for lane in self._lanes}
        )
        deltas = {
            lane: F.sum(F.abs(col(lane) - col(f"{lane}_before")))
            for lane in self._lanes
        }
        joined, metrics = self._moves.checkpoint(
            self._step(vector).join(previous, "id", "full").fillna(0.0), **deltas
        )
        return joined.select("id", *self._lanes), {
            lane: delta or 0.0 for lane, delta in metrics.items()
        }

    def vector(self, state: DataFrame) -> DataFrame:
        """Convert a checkpointed state to ranks by redistributing the teleport pool's rank across pages."""
        if self._restart is None:
            return state
        pool_rank = (
            state.filter(col("id") == TELEPORT_POOL_ID)
            .agg(*(F.sum(lane).alias(lane) for lane in self._lanes))
            .first()
        )
        restart_weights = self._restart.withColumnsRenamed(
            {lane: f"{lane}_restart" for lane in self._lanes}
        )
        ranks = {
            lane: coalesce_zero(lane)
            + (pool_rank[lane] or 0.0) * coalesce_zero(f"{lane}_restart")
            for lane in self._lanes
        }
        return (
            state.join(restart_weights, "id", "full")
            .withColumns(ranks)
            .select("id", *self._lanes)
        )

    def ranked(self, pages: DataFrame, state: DataFrame, ahead: bool) -> DataFrame:
        """Join every lane to the ``(id, ...)`` pages. With ``ahead``, add the next step's ranks as ``<lane>_ahead``."""
        joined = pages.join(self.vector(state), "id", "left")
        if ahead:
            next_ranks = self.vector(self.run(state, 1)).toDF(
                "id", *(f"{lane}_ahead" for lane in self._lanes)
            )
            joined = joined.join(next_ranks, "id", "left")
        return joined.fillna(0.0, joined.columns[len(pages.columns) :])


def get_valid_ranks(ranks: DataFrame) -> DataFrame:
    """Return the highest finite, non-negative ``page_rank`` for each page."""
    return dedupe_ranks(
        ranks.filter(isnotnull("page") & is_finite(col(RANK)) & (col(RANK) >= 0))
    )


def _uniform_vector(graph: Graph, lanes: Sequence[str] = (RANK,)) -> Stored:
    return graph.pages.select(
        "id", *(lit(graph.even_share).alias(lane) for lane in lanes)
    )


def _damped_transitions(
    graph: Graph, damping: Damping | None
) -> tuple[DataFrame, GraphShape]:
    """Build one transition per link, plus a self-loop per page when damping is enabled."""
    if damping is None:
        return graph.transitions().withColumnRenamed("prob", _weight(RANK)), graph.shape
    weighted_links = graph.transitions().select(
        "src", "dst", (col("prob") * damping.sent).alias(_weight(RANK))
    )
    self_loops = graph.pages.frame.select("id", "id", lit(damping.kept))
    return weighted_links.union(self_loops), GraphShape(
        graph.shape.links + graph.pages.rows, graph.shape.widest + 1
    )


@contextmanager
def _damped_walk(
    graph: Graph, damping: Damping | None, start: DataFrame
) -> Iterator[tuple[_Walk | BlockWalk, DataFrame | None]]:
    """Choose a plain or damped walk implementation for the graph and yield it with its initial state."""
    if should_use_blocks(start.sparkSession, graph.shape):
        with block_walk(graph, {RANK: make_lane(damping)}, start) as walk:
            yield walk, None
    else:
        with propagation(*_damped_transitions(graph, damping)) as transitions:
            yield _Walk(transitions, [RANK]), start


def _power_iteration(
    links: DataFrame | Graph,
    ranks: DataFrame | None,
    iterations: int,
    damping: Damping | None,
    digits: int | None,
    on_step: StepCallback | None,
) -> DataFrame:
    if isinstance(links, Graph):
        graph = links
        start = (
            _uniform_vector(graph).frame
            if ranks is None
            else graph.numbered(get_valid_ranks(ranks))
        )
    elif ranks is None:
        graph = Graph.of(links)
        start = _uniform_vector(graph).frame
    else:
        ranks = materialize(get_valid_ranks(ranks)).frame
        graph = Graph.of(with_pages(links, ranks))
        start = graph.numbered(ranks)

    def resolve_page_names(vector: DataFrame) -> DataFrame:
        pages = graph.pages.frame.join(vector, "id", "left")
        return pages.filter(isnotnull(RANK) | (col("in_degree") > 0)).select(
            "page", coalesce_zero(RANK)
        )

    if digits is None and on_step is None and iterations > 0:
        with _damped_walk(graph, damping, start) as (walk, state):
            pages = graph.pages.frame.join(
                walk.vector(walk.run(state, iterations)), "id", "left"
            )
        output_filter = col("in_degree") > 0 if damping is None else lit(True)
        if damping is not None and ranks is not None:
            pages = pages.join(
                start.select("id", lit(True).alias("is_ranked")), "id", "left"
            )
            output_filter = (col("in_degree") > 0) | col("is_ranked")
        return pages.filter(output_filter).select("page", coalesce_zero(RANK))

    callback = (
        (lambda step, vector: on_step(step, resolve_page_names(vector)))
        if on_step
        else None
    )
    with propagation(*_damped_transitions(graph, damping)) as transitions:
        return resolve_page_names(
            _Walk(transitions, [RANK], digits).run(start, iterations, on_step=callback)
        )


def pagerank_plain(
    links: DataFrame,
    ranks: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    digits: int | None = None,
    on_step: StepCallback | None = None,
) -> DataFrame:
    """Run undamped PageRank from ``ranks`` or 1/N, and return ``(page, page_rank)`` for pages with an in-link.

    ``digits`` rounds after every step, which zeroes out small ranks on a large graph. ``on_step`` is called with each
    step's number and rank vector, for example to save intermediate results.
    """
    return _power_iteration(links, ranks, iterations, None, digits, on_step)


def pagerank_damped(
    links: DataFrame | Graph,
    ranks: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    beta: float = DEFAULT_BETA,
    digits: int | None = None,
    on_step: StepCallback | None = None,
) -> DataFrame:
    """Like ``pagerank_plain``, but every page retains ``beta`` of its own rank, so no ranked page is dropped.

    If ``links`` is a ``Graph``, its page ids are already assigned and only its pages are ranked.
    """
    return _power_iteration(links, ranks, iterations, Damping(beta), digits, on_step)


def pagerank_converged(
    graph: Graph,
    ranks: DataFrame | None = None,
    tolerance: float = 0.01,
    max_iterations: int = 40,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Run damped PageRank until a step's L1 change is below ``tolerance`` or ``max_iterations`` is reached.

    Every row also reports the number of ``iterations``, the ``last_change`` and whether the run ``converged``.
    """
    if max_iterations < 1:
        raise ValueError("at least one iteration is needed to measure a change")
    vector = (
        _uniform_vector(graph).frame
        if ranks is None
        else graph.numbered(get_valid_ranks(ranks))
    )
    with _damped_walk(graph, Damping(beta), vector) as (walk, state):
        for iterations in range(1, max_iterations + 1):
            state, deltas = walk.measured_step(state)
            metrics = {
                "iterations": iterations,
                "last_change": deltas[RANK],
                "converged": deltas[RANK] < tolerance,
            }
            if metrics["converged"]:
                break
        vector = walk.vector(state)
    ranked = graph.pages.frame.join(vector, "id", "left").select(
        "page", coalesce_zero(RANK)
    )
    return ranked.withColumns({name: lit(value) for name, value in metrics.items()})


def _teleport_transitions(
    graph: Graph, betas: Mapping[str, float], restart: Stored
) -> tuple[DataFrame, GraphShape]:
    """Build transitions along links, from each page to the pool, and from the pool to nodes one step past a restart."""

    def weight_columns(weight_fn: Callable[[Damping], Column]) -> list[Column]:
        return [
            weight_fn(Damping(beta)).alias(_weight(lane))
            for lane, beta in betas.items()
        ]

    pool_id = lit(TELEPORT_POOL_ID).cast("bigint")
    weighted_links = graph.transitions().select(
        "src", "dst", *weight_columns(lambda damping: col("prob") * damping.sent)
    )
    teleport_weights = weight_columns(
        lambda damping: when(is_dead_end(), 1.0).otherwise(damping.kept)
    )
    from_pages = weighted_links.union(
        graph.pages.frame.select("id", pool_id, *teleport_weights)
    )
    with_restart = lookup_join(
        from_pages, restart.select(col("id").alias("src"), *betas), ["src"]
    )
    from_pool = with_restart.groupBy(pool_id, "dst").agg(
        *(F.sum(col(_weight(lane)) * col(lane)) for lane in betas)
    )
    return from_pages.union(from_pool), GraphShape(
        graph.shape.links + 2 * graph.pages.rows + 1, graph.pages.rows + 1
    )


@contextmanager
def _teleporting_walk(
    graph: Graph, betas: Mapping[str, float], restart: Stored, start: DataFrame
) -> Iterator[tuple[_Walk | BlockWalk, DataFrame | None]]:
    """Choose a teleporting walk implementation for the graph and yield it with its initial state."""
    if should_use_blocks(start.sparkSession, graph.shape):
        lanes = {
            lane: make_lane(Damping(beta), teleports=True)
            for lane, beta in betas.items()
        }
        with block_walk(graph, lanes, start, restart.frame) as walk:
            yield walk, None
    else:
        with propagation(*_teleport_transitions(graph, betas, restart)) as transitions:
            yield _Walk(transitions, list(betas), restart=restart.frame), start


def compute_teleporting_ranks(
    graph: Graph,
    betas: Mapping[str, float],
    restart: DataFrame | Stored | None = None,
    start: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    tolerance: float | None = None,
    ahead: bool = False,
) -> DataFrame:
    """Return the graph's pages with one column of teleporting PageRank for each lane in ``betas``.

    ``restart`` and ``start`` are ``(id, <lane>...)`` with lanes that sum to 1. ``restart`` defaults to the uniform
    distribution and ``start`` defaults to ``restart``. If ``tolerance`` is set, ``iterations`` is ignored and the run
    continues until each lane's L1 error is guaranteed to be within it. With ``ahead``, a ``<lane>_ahead`` column holds
    the next step's ranks.

    Summing the rank on dead ends would require a separate job per step. Instead, teleporting rank moves to a virtual
    node, the pool, which represents that rank distributed across pages according to ``restart``. The pool's outgoing
    transitions are therefore the ``restart``-weighted average of the pages'. The ranks are identical at every step.
    """
    if tolerance is not None and min(tolerance, *betas.values()) <= 0:
        raise ValueError(
            "reaching a tolerance needs the tolerance and beta to be positive"
        )
    lanes = list(betas)
    differ_only_in_beta = (
        len(lanes) > 1
        and restart is None
        and start is None
        and tolerance is None
        and not ahead
    )
    if differ_only_in_beta and should_use_blocks(
        graph.pages.frame.sparkSession, graph.shape
    ):
        dampings = {lane: Damping(beta) for lane, beta in betas.items()}
        return run_shared_walk(graph, dampings, iterations)
    restart = (
        _uniform_vector(graph, lanes)
        if restart is None
        else ensure_materialized(restart)
    )
    with _teleporting_walk(
        graph, betas, restart, restart.frame if start is None else start
    ) as (walk, state):
        state = (
            walk.run(state, iterations)
            if tolerance is None
            else _run_until_converged(walk, state, betas, tolerance)
        )
        return walk.ranked(graph.pages.frame, state, ahead)


def _run_until_converged(
    walk: _Walk | BlockWalk,
    state: DataFrame | None,
    betas: Mapping[str, float],
    tolerance: float,
) -> DataFrame | RDD:
    """Iterate until every lane's error bound is within ``tolerance``.

    Deltas shrink by a factor of ``1 - beta`` per step, so the remaining error is at most ``(1 - beta) / beta`` times
    the latest delta.
    """
    while True:
        state, deltas = walk.measured_step(state, after=STEPS_PER_CHECK - 1)
        if all(
            deltas[lane] * (1 - beta) / beta <= tolerance
            for lane, beta in betas.items()
        ):
            return state


def _normalize_ranks(vector: DataFrame) -> Stored | None:
    stored = materialize(vector, total=F.sum(RANK))
    return (
        stored.select("id", (col(RANK) / stored.totals["total"]).alias(RANK))
        if stored.totals["total"]
        else None
    )


def pagerank_teleport(
    graph: Graph,
    restart: DataFrame | None = None,
    previous: DataFrame | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    beta: float = DEFAULT_BETA,
    tolerance: float | None = None,
    ahead: bool = False,
) -> DataFrame:
    """Run PageRank with teleportation and return the graph's pages with a ``page_rank`` that sums to 1.

    ``restart`` gives ``(page, page_rank)`` teleport weights on any scale; if none is positive, teleportation is
    uniform. ``previous`` is an earlier result to warm-start from, with new pages initialized to 1/N.
    With ``ahead``, ``page_rank_ahead`` holds the next step's ranks.
    """
    weights = (
        None
        if restart is None
        else _normalize_ranks(graph.numbered(get_valid_ranks(restart)))
    )
    start = None
    if previous is not None:
        previous_ranks = graph.pages.frame.join(
            previous.select("page", RANK), "page", "left"
        )
        start = _normalize_ranks(
            previous_ranks.select(
                "id", coalesce(RANK, lit(graph.even_share)).alias(RANK)
            )
        )
    return compute_teleporting_ranks(
        graph,
        {RANK: beta},
        weights,
        start.frame if start else None,
        iterations,
        tolerance,
        ahead,
    )


def get_topic_seed_pages(graph: Graph, topic_pages: DataFrame) -> Stored:
    """Return the distinct ``(topic, id)`` pairs for the topic pages present in the graph."""
    return materialize(graph.numbered(topic_pages.select("topic", "page").distinct()))


def topic_pagerank(
    graph: Graph,
    topic_pages: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Return topic-sensitive ``(topic, page, page_rank)`` for every page, teleporting only to each topic's seeds."""
    seeds = get_topic_seed_pages(graph, topic_pages).frame
    results = [
        create_small_dataframe(
            seeds.sparkSession, [], f"topic string, page string, {RANK} double"
        )
    ]
    topics = materialize(seeds.groupBy("topic").count()).frame.toLocalIterator()
    for batch in itertools.batched(topics, TOPICS_PER_PASS):
        lanes = {f"topic_{i}": row for i, row in enumerate(batch)}
        restart_weights = (
            F.sum(when(col("topic") == topic, 1 / num_seeds).otherwise(0.0)).alias(lane)
            for lane, (topic, num_seeds) in lanes.items()
        )
        restart = seeds.groupBy("id").agg(*restart_weights)
        ranked = compute_teleporting_ranks(
            graph, dict.fromkeys(lanes, beta), restart, iterations=iterations
        )
        by_topic = (
            struct(lit(row.topic).alias("topic"), col(lane).alias(RANK))
            for lane, row in lanes.items()
        )
        results.append(ranked.select("page", inline(array(*by_topic))))
    return reduce(DataFrame.unionByName, results)
