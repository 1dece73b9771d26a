"""PageRank power iteration over ``LinkBlocks``."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tastegraph.functions import rank_kernels
from tastegraph.functions.rank_kernels import RankVariant
from tastegraph.operators.graph import Graph
from tastegraph.operators.link_blocks import LinkBlocks, link_blocks
from tastegraph.operators.rank_steps import Damping
from tastegraph.sources.scratch import materialize


def make_lane(damping: Damping | None, teleports: bool = False) -> RankVariant:
    """Build a PageRank variant: undamped if ``damping`` is None, otherwise damped or teleporting."""
    return (
        RankVariant(damping.sent, damping.kept, teleports)
        if damping
        else RankVariant(1.0, 0.0, False)
    )


def _vector_schema(lanes: Iterable[str]) -> str:
    return ", ".join(["id bigint", *(f"`{variant}` double" for variant in lanes)])


class BlockWalk:
    """Iterates PageRank variants (``lanes``) over link blocks. ``state`` is the pending messages, initially None."""

    def __init__(self, blocks: LinkBlocks, lanes: Mapping[str, RankVariant]):
        self._blocks, self._lanes = blocks, dict(lanes)

    def _step(self, state: RDD | None, remember: bool) -> RDD:
        return self._blocks.step(
            partial(rank_kernels.step, lanes=self._lanes, remember=remember), state
        )

    def run(self, state: RDD | None, steps: int) -> RDD | None:
        """Run ``steps`` iterations and return the new state."""
        for _ in range(steps):
            state = self._step(state, remember=False)
        return state

    def traced_step(self, state: RDD | None) -> tuple[RDD, dict[str, dict[str, float]]]:
        """Run one step and collect ``total_rank``, ``dead_end_rank``, ``max_rank`` and ``rank_change`` per variant."""
        state = self._step(state, remember=True)
        metrics_df = self._blocks.rows(
            partial(rank_kernels.measures, lanes=self._lanes),
            state,
            rank_kernels.METRICS_SCHEMA,
        )
        rows = metrics_df.collect()
        reducers = dict.fromkeys(metrics_df.columns[1:], sum) | {"max_rank": max}
        return state, {
            variant: {
                name: reducer(row[name] for row in rows if row.lane == variant)
                for name, reducer in reducers.items()
            }
            for variant in self._lanes
        }

    def measured_step(
        self, state: RDD | None, after: int = 0
    ) -> tuple[RDD, dict[str, float]]:
        """Run ``after + 1`` steps and return the new state and each variant's L1 change in the last step."""
        state, variant_metrics = self.traced_step(self.run(state, after))
        return state, {
            variant: metrics["rank_change"]
            for variant, metrics in variant_metrics.items()
        }

    def vector(self, state: RDD | None) -> DataFrame:
        """Materialize ``(id, <variant>...)`` for every page."""
        schema = _vector_schema(self._lanes)
        return self._blocks.materialize(
            partial(rank_kernels.vector, lanes=self._lanes), state, schema
        ).frame

    def ranked(self, pages: DataFrame, state: RDD | None, lookahead: bool) -> DataFrame:
        """Join each variant's ranks to the graph's ``(id, ...)`` pages and materialize the result.

        With ``lookahead``, also add ``<variant>_ahead`` columns holding the ranks one step later.
        """
        kernel = rank_kernels.vector
        columns = list(self._lanes)
        if lookahead:
            kernel = rank_kernels.both_vectors
            state = self._step(state, remember=True)
            columns += [f"{variant}_ahead" for variant in self._lanes]
        joined = self._blocks.join(
            pages, partial(kernel, lanes=self._lanes), state, _vector_schema(columns)
        )
        return materialize(joined).frame


def _rank_blocks(
    graph: Graph,
    lanes: Mapping[str, RankVariant],
    start: DataFrame,
    restart: DataFrame | None,
) -> AbstractContextManager[LinkBlocks]:
    def alias_columns(vector: DataFrame, role: str) -> list[Column]:
        return [
            col(variant).cast("double").alias(f"{variant}_{role}")
            for variant in lanes
            if variant in vector.columns
        ]

    vectors = {"start": None if start is restart else start, "restart": restart}
    values = (
        vector.select("id", *alias_columns(vector, role))
        for role, vector in vectors.items()
        if vector is not None
    )
    links = graph.links.frame.select("src", "dst", "link_count")
    pages = graph.pages.frame.select("id", "out_degree")
    return link_blocks(links, pages, graph.shape, *values)


@contextmanager
def block_walk(
    graph: Graph,
    lanes: Mapping[str, RankVariant],
    start: DataFrame,
    restart: DataFrame | None = None,
) -> Iterator[BlockWalk]:
    """Yield a walk with initial ranks ``start`` and teleport distribution ``restart``, both ``(id, <variant>...)``."""
    with _rank_blocks(graph, lanes, start, restart) as blocks:
        yield BlockWalk(blocks, lanes)


def run_shared_walk(
    graph: Graph, dampings: Mapping[str, Damping], steps: int
) -> DataFrame:
    """Rank pages for several dampings at the shuffle cost of one, with uniform initial and teleport distributions.

    Let x(j) be the distribution after j steps of a random walk that restarts only at dangling nodes. For any beta, the
    ranks after k steps are ``(1 - beta)^k x(k)`` plus ``beta (1 - beta)^j x(j)`` for every j below k. Only x is
    shuffled, and each block accumulates these sums for its own pages.
    """
    uniform = graph.pages.frame.select(
        "id", lit(graph.even_share).alias(rank_kernels.RANDOM_WALK)
    )
    with _rank_blocks(
        graph, rank_kernels.RANDOM_WALK_VARIANTS, uniform, uniform
    ) as blocks:
        messages, remaining_mass = None, dict.fromkeys(dampings, 1.0)
        for _ in range(steps):
            weights = {
                variant: remaining_mass[variant] * damping.kept
                for variant, damping in dampings.items()
            }
            messages = blocks.step(
                partial(rank_kernels.series_step, shares=weights), messages
            )
            remaining_mass = {
                variant: remaining_mass[variant] * damping.sent
                for variant, damping in dampings.items()
            }
        kernel = partial(rank_kernels.series_vector, shares=remaining_mass)
        return materialize(
            blocks.join(
                graph.pages.frame, kernel, messages, _vector_schema(remaining_mass)
            )
        ).frame
