"""Check monthly co-occurrence counts and backtests against a Python replay of a synthetic five-year rating log."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from tastegraph.operators import timeline
from tastegraph.operators.cooccurrence import PAIR_KEY, item_pairs
from tastegraph.operators.evaluation import monthly_backtest
from tastegraph.operators.ratings import rated_cells
from tastegraph.operators.timeline import (
    CooccurrenceTimeline,
    get_latest_monthly_ratings,
)
from tastegraph.session import BROADCAST_BYTES_KEY, settings
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests.samples import timestamp_at_day
from tests.support import LARGE_SCALE_CONF, collect_as_dict, collect_sorted_rows


def generate_five_year_ratings() -> list[tuple]:
    """Generate ratings whose IDs are not in time order, so a later arrival may not supersede an earlier one."""
    rng = random.Random(1)
    ratings = [
        (rng.randrange(80), f"m{int(60 ** rng.random())}", rng.randrange(-1, 11) / 2)
        for _ in range(1500)
    ]
    return [
        (rating_id, *row, None, timestamp_at_day(rng.uniform(0, 1825)))
        for rating_id, row in enumerate(ratings)
    ]


def generate_skewed_ratings() -> list[tuple]:
    """Generate six months of ratings, a third of them from two users who also rate many movies nobody else does."""
    rng = random.Random(2)
    interactions = [
        (rng.randrange(120), f"m{int(60 ** rng.random())}") for _ in range(500)
    ]
    interactions += [
        (-heavy_user, f"m{rng.randrange(150)}")
        for heavy_user in (1, 2)
        for _ in range(125)
    ]
    return [
        (
            rating_id,
            *key,
            rng.randrange(-1, 11) / 2,
            None,
            timestamp_at_day(rng.uniform(0, 180)),
        )
        for rating_id, key in enumerate(interactions)
    ]


def month_of(row: tuple) -> date:
    return row[5].date().replace(day=1)


def build_model_before_month(rows: list[tuple], month: date) -> tuple[dict, Counter]:
    histories = defaultdict(dict)
    for row in rows:
        if month_of(row) < month:
            histories[row[1]][row[2]] = row[3]
    return dict(histories), Counter(
        (a, b) for history in histories.values() for a in history for b in history
    )


def replay_month(rows: list[tuple], month: date) -> list[tuple]:
    histories, counts = build_model_before_month(rows, month)
    month_interactions = {
        row[1:3] for row in rows if month_of(row) == month and row[1] in histories
    }
    targets = {
        (user, movie)
        for user, movie in month_interactions
        if movie not in histories[user]
    }
    users = {user for user, _ in targets}
    totals = Counter(a for a, _ in counts.elements())

    def score_by_cooccurrence(history: dict) -> dict:
        candidates = [a for a in totals if any(counts[a, b] for b in history)]
        return {
            a: round(
                sum(counts[a, b] * rating for b, rating in history.items()) / totals[a],
                9,
            )
            for a in candidates
        }

    results = []
    for method, score_fn in (
        ("cooccurrence", score_by_cooccurrence),
        ("popular", lambda _: {a: counts[a, a] for a in totals}),
    ):
        hits = 0
        for user in users:
            ranked = sorted(
                (-score, a)
                for a, score in score_fn(histories[user]).items()
                if a not in histories[user]
            )
            hits += sum((user, movie) in targets for _, movie in ranked[:3])
        results += [(month, method, len(users), len(targets), hits)] * bool(targets)
    return results


@pytest.fixture
def log(spark):
    return create_small_dataframe(
        spark, generate_five_year_ratings(), SCHEMAS["ratings"]
    )


@pytest.fixture
def terms(monkeypatch):
    """Record how many pair rows each timeline generates, and disable `item_pairs` in the cooccurrence module."""
    pair_row_counts = []

    def item_pairs_spy(interactions, load):
        pair_row_counts.append((pairs := item_pairs(interactions, load=load)).count())
        return pairs

    monkeypatch.setattr(timeline, "item_pairs", item_pairs_spy)
    monkeypatch.setattr("tastegraph.operators.cooccurrence.item_pairs", None)
    return pair_row_counts


def replay_all_months(rows: list[tuple]) -> list[tuple]:
    return [
        row
        for month in sorted({*map(month_of, rows)})
        for row in replay_month(rows, month)
    ]


def test_sixty_month_backtest_generates_pairs_only_once(log, terms, either_way):
    assert [
        row[:5] for row in collect_sorted_rows(monthly_backtest(log))
    ] == replay_all_months(generate_five_year_ratings())
    assert len({*map(month_of, generate_five_year_ratings())}) == 60 and terms == [
        item_pairs(rated_cells(log)).count()
    ]


def test_backtest_skips_pair_generation_for_heavy_users(spark, terms):
    log = create_small_dataframe(spark, generate_skewed_ratings(), SCHEMAS["ratings"])
    with settings(spark, LARGE_SCALE_CONF):
        assert [
            row[:5] for row in collect_sorted_rows(monthly_backtest(log))
        ] == replay_all_months(generate_skewed_ratings())
    assert terms == [item_pairs(rated_cells(log.filter("user_id >= 0"))).count()]
    assert terms[0] < item_pairs(rated_cells(log)).count() / 5


def test_months_too_large_to_broadcast_together_are_scored_without_tiers(
    spark, log, monkeypatch
):
    monkeypatch.setattr("tastegraph.operators.tiers.tier_count", None)
    with settings(spark, {BROADCAST_BYTES_KEY: 0}):
        assert [
            row[:5] for row in collect_sorted_rows(monthly_backtest(log))
        ] == replay_all_months(generate_five_year_ratings())


def test_counts_can_be_read_as_of_any_month(log):
    counts = CooccurrenceTimeline.of(get_latest_monthly_ratings(log))
    for month in (date(2025, 1, 1), date(2026, 7, 1), date(2040, 1, 1)):
        assert (
            collect_as_dict(counts.counts_before(month), PAIR_KEY, "pair_count")
            == build_model_before_month(generate_five_year_ratings(), month)[1]
        )


def test_empty_log_yields_empty_backtest_and_drift(log):
    assert collect_sorted_rows(monthly_backtest(log.limit(0))) == []
    assert (
        collect_sorted_rows(
            CooccurrenceTimeline.of(get_latest_monthly_ratings(log.limit(0))).drift()
        )
        == []
    )
