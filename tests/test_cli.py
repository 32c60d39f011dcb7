"""End-to-end CLI tests, from raw files to the report. All reviews and banks are synthetic."""

import json
import os

import pytest

from starsift.cli import main
from starsift.plans.history import review_states_table
from starsift.plans.ingest import bad_lines_table
from starsift.plans.totals import monthly_summary_table
from starsift.plans.vocabulary import StoredVocabulary
from starsift.queries.catalog import all_queries
from starsift.sources.csv_files import read_reviews_csv
from starsift.sources.tables import table_path
from starsift.streaming.incidents import ComplaintBursts
from starsift.streaming.ratings import CurrentRatings
from tests.helpers import rows

REVIEWS = [
    ("alpha", "en", 5, "Great design, easy to use"),
    ("alpha", "en", 5, "Great design, easy to use"),
    ("alpha", "en", 1, 'Transfers are slow,\n"always"'),
    ("alpha", "fr", 1, "Trop lent"),
    ("beta", "en", 2, "It crashed"),
    ("gamma", "en", 4, "Nobody knows this bank"),
]
EXPECTED_INSIGHTS = [
    (
        "Alpha Bank",
        ["User Interface & Experience"],
        ["Transaction Performance"],
        2,
        3.0,
        1,
    ),
    ("Beta Bank", [], ["Reliability & Bugs"], 1, 2.0, 2),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the directory containing the input files."""
    fields = ("app_id", "lang", "score", "content")
    records = (
        dict(
            zip(fields, review),
            review_id=review_id,
            country="et",
            at="2024-01-05 10:00:00",
        )
        for review_id, review in enumerate(REVIEWS)
    )
    inputs = {
        "feed.jsonl": "\n".join(map(json.dumps, records)),
        "apps.csv": "app_id,bank\nalpha,ALP\nbeta,Beta Mobile\ngamma,GAM\n",
        "roster.csv": "entry_no,bank_name,app_name\n1,Alpha Bank,\n2,Beta Bank,Beta Mobile\n",
        "banks.csv": "bank_id,bank_name,app_name\n1,Alpha Bank,\n2,Beta Bank,Beta Mobile\n",
        "short.csv": "alias,bank_name\nALP,Alpha Bank\n",
        "rules.jsonl": json.dumps(
            {"rule_no": 1, "theme": "Pace", "keywords": ["slow"]}
        ),
    }
    for name, content in inputs.items():
        (tmp_path / name).write_text(content)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_run_all_produces_expected_insights(spark, run, tmp_path):
    inputs = "--input @feed.jsonl --apps @apps.csv --banks @banks.csv --abbreviations @short.csv"
    run(f"run-all {inputs} --sentiment weights --output @run")
    assert (
        rows(spark.read.parquet(f"{tmp_path}/run/report/001/insights"))
        == EXPECTED_INSIGHTS
    )


def test_only_standalone_prepare_limits_to_500_rows_per_app(spark, run, tmp_path):
    fields = {
        "app_id": "beta",
        "lang": "en",
        "country": "et",
        "at": "2024-01-05 10:00:00",
    }
    records = (
        fields | {"review_id": n, "content": f"text {n}", "score": 5}
        for n in range(501)
    )
    (tmp_path / "feed.jsonl").write_text("\n".join(map(json.dumps, records)))
    run("prepare --input @feed.jsonl --apps @apps.csv --output @clean")
    assert read_reviews_csv(spark, f"{tmp_path}/clean").count() == 500
    run("run-all --input @feed.jsonl --apps @apps.csv --banks @banks.csv --output @run")
    insights = spark.read.parquet(f"{tmp_path}/run/report/001/insights")
    assert rows(insights, "bank_name", "review_count") == [("Beta Bank", 501)]


@pytest.mark.parametrize(
    "command", ["prepare", "stream-prepare --dumps --checkpoint @progress"]
)
def test_bad_dump_lines_are_counted_and_quarantined_once(
    spark, run, tmp_path, caplog, command
):
    # These lines are deliberately invalid.
    bad_lines = [("cut {", "malformed")] * 2 + [('{"review_id": 9}', "incomplete")]
    lines = [
        (tmp_path / "feed.jsonl").read_text(),
        " ",
        *(line for line, _ in bad_lines),
    ]
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "january.jsonl").write_text("\n".join(lines))
    for _ in range(2):
        run(f"{command} --input @dumps --apps @apps.csv --output @out")
    quarantine = bad_lines_table(spark, f"{tmp_path}/out-bad-lines").read()
    assert rows(quarantine, "raw_line", "status") == bad_lines
    assert caplog.text.count("3 more dump lines hold no record") == 1


def test_enrich_accepts_csv_rules_and_rejects_commas_in_theme_names(
    spark, run, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "review,rating,bank\nlong delay,1,ALP\nhigh fee,1,ALP\n"
    )
    (tmp_path / "rules.csv").write_text(
        'rule_no,theme,keywords\n1,Pace,"slow, delay"\n2,None,\n'
    )
    run("enrich --input @in.csv --rules @rules.csv --output @out")
    themes = rows(read_reviews_csv(spark, f"{tmp_path}/out"), "identified_themes")
    assert themes == [("General/Other",), ("Pace",)]
    (tmp_path / "rules.csv").write_text(
        'rule_no,theme,keywords\n1,"Fees, Rates",fee;rate\n'
    )
    with pytest.raises(ValueError, match="Fees, Rates"):
        run("enrich --input @in.csv --rules @rules.csv --output @out")


@pytest.mark.parametrize("direction", [1, -1])
def test_merge_fetches_is_independent_of_line_order(spark, run, tmp_path, direction):
    timestamp = "2024-01-0{} 10:00:00".format
    records = [
        {"review_id": 1, "content": "old", "at": timestamp(1)},
        {"review_id": 1, "content": "new", "at": timestamp(2)},
        {
            "review_id": 2,
            "content": "old",
            "at": timestamp(2),
            "fetched_at": timestamp(3),
        },
        {
            "review_id": 2,
            "content": "new",
            "at": timestamp(1),
            "fetched_at": timestamp(4),
        },
    ]
    lines = [json.dumps(record | {"app_id": "beta"}) for record in records[::direction]]
    (tmp_path / "feed.jsonl").write_text("\n".join(lines))
    run("merge-fetches --input @feed.jsonl --batch january --output @states")
    states = review_states_table(spark, f"{tmp_path}/states").read()
    assert rows(states, "review_id", "content") == [(1, "new"), (2, "new")]


def test_maintenance_commands(spark, run, tmp_path, capsys):
    (tmp_path / "fixes.csv").write_text(
        "row_id,review_id,review,bank,rating,sentiment_label,sentiment_score,identified_theme(s)\n"
        "9,7,Bad,Alpha Bank,1,,,\n10,7,Good,Alpha Bank,5,,,\n11,8,Awful,Beta Bank,1,FAILED,0.5,\n"
    )
    run("upsert-banks --roster @roster.csv --warehouse @warehouse")
    run("check --input @fixes.csv --warehouse @warehouse --output @checked")
    rejected = spark.read.parquet(f"{tmp_path}/checked/rejected")
    assert rows(rejected, "row_id", "reasons") == [(10, ["key_repeated"])]

    run("upsert-reviews --input @fixes.csv --warehouse @warehouse")
    run("rescore --warehouse @warehouse")
    run("compact --warehouse @warehouse")
    assert capsys.readouterr().out.count("-upsert-") == 2
    run("export --warehouse @warehouse --output @view")
    view = rows(spark.read.parquet(f"{tmp_path}/view"), "review_id", "sentiment_label")
    assert view == [(7, "POSITIVE"), (8, "NEGATIVE")]

    run("train --warehouse @warehouse --output @model")
    run("enrich --input @fixes.csv --output @scored --sentiment trained:@model")
    labels = dict(
        rows(read_reviews_csv(spark, f"{tmp_path}/scored"), "review", "sentiment_label")
    )
    assert (labels["Good"], labels["Awful"]) == ("POSITIVE", "NEGATIVE")


def test_summary_and_vocabulary_updates_are_idempotent(
    spark, run, awkward, awkward_dir, tmp_path
):
    facts, collected = (
        table_path(awkward_dir, name) for name in ("reviews", "collected_reviews")
    )
    for _ in range(2):
        run(f"refresh-summary --input {facts} --batch first --output @summary")
        run(f"update-vocabulary --input {collected} --batch first --output @terms")
    summary = monthly_summary_table(spark, f"{tmp_path}/summary").read()
    dated_count = awkward.reviews.filter("review_date IS NOT NULL").count()
    assert summary.groupBy().sum("review_count").first()[0] == dated_count
    terms = StoredVocabulary(spark, f"{tmp_path}/terms").terms.read()
    assert set(rows(terms, "old_doc_freq")) == {(0,)}


def test_missing_warehouse_or_unknown_backend_raises(run):
    with pytest.raises(FileNotFoundError):
        run("report --warehouse @nowhere --output @report")
    with pytest.raises(ValueError, match="--sentiment"):
        run("enrich --input @apps.csv --output @enriched --sentiment guess")


def test_stream_monitors_share_feed_and_checkpoint(spark, awkward, run, tmp_path):
    awkward.review_feed.write.parquet(f"{tmp_path}/landed")
    run(
        "stream-monitor --input @landed --apps @apps.csv --output @live --checkpoint @progress"
    )
    metrics = CurrentRatings(spark, f"{tmp_path}/live").figures.read()
    distinct_review_count = awkward.review_feed.select("review_id").distinct().count()
    assert metrics.groupBy().sum("review_count").first()[0] == distinct_review_count
    assert not ComplaintBursts(spark, f"{tmp_path}/live").bursts().isEmpty()


def test_queries_are_listed_and_run_by_name(spark, run, awkward_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    run(f"query --name rating_range --tables {awkward_dir} --save @range")
    assert rows(spark.read.parquet(f"{tmp_path}/range")) == [(-1, 9)]
