"""Boundary tests for the queries, using synthetic rows and hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starsift.functions.numbers import to_stored_score, to_truncated_int, to_whole_int
from starsift.queries.catalog import all_queries
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, rows, texts

NOON = datetime(2024, 3, 9, 12)
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Stored review ids start at 1."""

    def run_query(name: str, reviews: list[dict] = (), **tables: list) -> list[tuple]:
        reviews_with_ids = [
            row | {"review_id": n} for n, row in enumerate(reviews, start=1)
        ]
        tables |= {"reviews": reviews_with_ids, "banks": [(1, "A"), (2, "B"), (3, "C")]}
        return rows(all_queries()[name](spark, write_tables(tmp_path, tables)))

    return run_query


def make_fetched_review(review_id: int, **overrides) -> dict:
    defaults = {
        "app_id": "a",
        "lang": "en",
        "country": "et",
        "content": "text",
        "score": 5,
    }
    return (
        defaults
        | {"review_id": review_id, "posted_at": NOON, "fetched_at": NOON}
        | overrides
    )


def review(rating=1, *, bank=1, text=None, day=None, score=None, themes=None) -> dict:
    return {
        "bank_id": bank,
        "review_text": text,
        "rating": rating,
        "review_date": day,
        "sentiment_score": score and Decimal(score),
        "identified_themes": themes,
        "source": "Store",
    }


def test_latest_reviews_are_limited_to_500_per_star_rating(run):
    feed = [make_fetched_review(n, posted_at=NOON - n * SECOND) for n in range(1, 499)]
    feed += [make_fetched_review(n, posted_at=None) for n in (700, 600, 0)]
    feed += [
        make_fetched_review(800, score=1),
        make_fetched_review(801, score=6),
        make_fetched_review(802, lang="EN"),
    ]
    actual = [row[1:4] for row in run("latest_reviews_by_star", review_feed=feed)]
    assert actual == [
        (1, 1, 800),
        *((5, n, n) for n in range(1, 499)),
        (5, 499, 0),
        (5, 500, 600),
    ]


def test_lag_of_exactly_one_day_is_not_late(run):
    lags = [-0.5, 0, 86_400, 86_400.9, 86_401, 90_000]
    feed = [
        make_fetched_review(n, fetched_at=NOON + lag * SECOND)
        for n, lag in enumerate(lags)
    ]
    feed += [
        make_fetched_review(9, posted_at=None),
        *(make_fetched_review(n, fetched_at=NOON + 9 * DAY) for n in (1, 9)),
    ]
    assert run("feed_freshness", review_feed=feed) == [
        ("a", 6, 2, 1, 86_400, 90_000, 90_000)
    ]


def test_duplicate_load_detection_is_null_safe_and_case_sensitive(run):
    reviews = [review(text=text) for text in ("a", None, "A", "a", None, "a ", "a")]
    assert run("find_repeated_loads", reviews) == [
        (4, 1, 1, 3),
        (5, 1, 2, 2),
        (7, 1, 1, 3),
    ]


def test_row_audit_target_requires_400_complete_reviews(run):
    feed = [
        make_fetched_review(n, content=" " * n, app_id=f"a{n % 2}") for n in range(400)
    ]
    feed += [make_fetched_review(n, content=str(n), app_id="b") for n in range(399)]
    rejected_cases = {"content": "0"}, {"score": None}, {"lang": "EN"}
    feed += [
        make_fetched_review(1, app_id="b", **overrides) for overrides in rejected_cases
    ]
    apps = [("a0", "A"), ("a1", "A"), ("b", "B"), ("c", "C")]
    assert run("row_audit", review_feed=feed, apps=apps) == [
        ("A", 400, 400, 400, 400, True),
        ("B", 402, 401, 400, 399, False),
        ("C", 0, 0, 0, 0, False),
    ]


def test_auc_counts_tied_pairs_as_half(run):
    scores = [
        (5, "0.9"),
        (4, "0.3"),
        (2, "0.3"),
        (1, "0.1"),
        (5, "0.5"),
        (3, "0.9"),
        (0, "0.9"),
    ]
    reviews = [review(stars, score=score) for stars, score in scores] + [
        review(bank=2, score="0.9")
    ]
    assert run("sentiment_rating_agreement", reviews) == [
        (None, 2, 3, 1, 1, 3 / 5, 4 / 6),
        (1, 2, 2, 1, 0, 3 / 4, 3.5 / 4),
        (2, 0, 1, 0, 1, 0, None),
    ]


def test_missing_month_nulls_monthly_change_but_counts_toward_rolling_window(run):
    months = [(1, 2023, 12), (2, 2024, 1), (4, 2024, 1), (5, 2024, 3)]
    reviews = [
        review(stars, day=date(year, month, 28)) for stars, year, month in months
    ]
    reviews += [
        review(3, bank=2, day=date(2024, 1, 1)),
        review(0, bank=3, day=date(2024, 1, 31)),
    ]
    assert run("bank_monthly_trend", reviews) == [
        ("A", "2023-12", 1, 1, 1, None, 1),
        ("A", "2024-01", 2, 3, 7 / 3, 2, 1),
        ("A", "2024-03", 1, 5, 11 / 3, None, 1),
        ("B", "2024-01", 1, 3, 3, None, 1),
        ("C", "2024-01", 1, 0, 0, None, 3),
    ]


def test_peer_average_is_weighted_by_review_count_and_themes_are_deduplicated(run):
    reviews = [
        review(2, themes="Fees, Fees"),
        review(4, themes=" Fees,UI"),
        review(5, themes="nan"),
    ]
    reviews += [review(3, bank=2, themes="Fees"), review(0, bank=3, themes="Fees")]
    assert run("bank_theme_benchmark", reviews) == [
        ("A", "Fees", 2, 3, 1.5, 5, 1),
        ("A", "UI", 1, 4, None, 3.5, 1),
        ("B", "Fees", 1, 3, 2, None, 1),
        ("C", "Fees", 1, 0, 3, None, 3),
    ]


def test_spike_baseline_looks_back_exactly_28_days(run):
    today = NOON.date()
    history = {"in": (28, 28), "out": (29, 28), "just": (28, 27)}
    reviews = [review(day=today, themes="in,out,just")] * 3 + [
        review(day=today, themes="few")
    ] * 2
    for theme, (days_ago, count) in history.items():
        reviews += [review(0, day=today - days_ago * DAY, themes=theme)] * count
    spikes = [row for row in run("pain_point_spikes", reviews) if row[2] == today]
    assert spikes == [(1, "just", today, 3, 27), (1, "out", today, 3, 0)]


def test_examples_are_top_three_distinct_texts_with_ties_broken_by_lowest_id(run):
    quotes = [
        ("a", "0.8"),
        ("a", "0.9"),
        (" ", "1"),
        ("b", "0.7"),
        ("c", "0.7"),
        ("d", "0.7"),
    ]
    reviews = [review(4, text=text, score=score, themes="UI") for text, score in quotes]
    reviews += [
        review(2, text=score, score=score, themes="UI")
        for score in ("0.6", "0.5", "0.1")
    ]
    assert [row[2:5] for row in run("theme_example_reviews", reviews)] == [
        ("Driver", 1, 2),
        ("Driver", 2, 4),
        ("Driver", 3, 5),
        ("Pain Point", 1, 9),
        ("Pain Point", 2, 7),
    ]


def test_emerging_terms_require_five_reviews_and_compare_to_previous_calendar_month(
    run,
):
    by_month = {1: ["slow", None], 2: ["slow x"] * 5 + ["rare"] * 4, 4: ["slow"] * 5}
    reviews = [
        review(text=t, day=date(2024, m, 1))
        for m, month_texts in by_month.items()
        for t in month_texts
    ]
    assert_same_rows(
        run("emerging_terms", reviews),
        [
            ("2024-02", 1, "slow", 5, 1, (6 / 11) / (2 / 4)),
            ("2024-04", 1, "slow", 5, 0, 12 / 7),
        ],
    )


def test_terms_require_five_reviews_in_category_and_lift_ties_break_alphabetically(run):
    reviews = [review(2, text="slow slow fee")] * 5 + [
        review(0),
        review(3, text="good"),
    ]
    reviews += [review(4, text="good")] * 4 + [review(9, text="fee slow")]
    lift = (6 / 8) / (2 / 7)
    assert_same_rows(
        run("driver_and_pain_terms", reviews),
        [
            (1, "Pain Point", 1, "fee", 5, 1, lift),
            (1, "Pain Point", 2, "slow", 5, 1, lift),
        ],
    )


def test_rollup_distinguishes_null_dates_from_subtotals(run):
    reviews = [review(5, day=date(2024, 12, 31), score="0.75"), review(0, score="0.5")]
    assert run("rating_rollup", reviews) == [
        ("bank", "A", None, 2, 2.5, 0.75),
        ("bank_year", "A", None, 1, 0, None),
        ("bank_year", "A", 2024, 1, 5, 0.75),
        ("total", None, None, 2, 2.5, 0.75),
        ("year", None, None, 1, 0, None),
        ("year", None, 2024, 1, 5, 0.75),
    ]


def test_long_decimal_strings_are_parsed_without_intermediate_rounding(spark):
    expected = {
        "4." + "9" * 25: (4, None, Decimal("5")),
        "-4" + "9" * 60 + "e-60": (-4, None, Decimal("-5")),
        "4." + "0" * 30 + "1": (4, None, Decimal("4")),
        " 004." + "0" * 30: (4, 4, Decimal("4")),
        "0.00004" + "9" * 30: (0, None, Decimal("0")),
        "9.99994" + "9" * 30: (9, None, Decimal("9.9999")),
    }
    parsed_cols = (
        parse(col("review"))
        for parse in (to_truncated_int, to_whole_int, to_stored_score)
    )
    actual = texts(spark, *expected).select("review", *parsed_cols).collect()
    assert {row[0]: row[1:] for row in actual} == expected
