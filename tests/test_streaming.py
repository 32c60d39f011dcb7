"""Tests for streaming failure recovery and late-arriving data."""

import os
from datetime import datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starsift.queries import sql_parts
from starsift.schemas import REVIEW_FEED, TABLES
from starsift.sources.filesystem import Folder
from starsift.sources.tables import table_path
from starsift.streaming.incidents import ComplaintBursts, PainPointAlerts
from starsift.streaming.ratings import CurrentRatings
from starsift.streaming.runtime import Schedule, await_all, read_stream, replay
from tests.helpers import Stopped, arrow_table, rows, run_sql

NOON = datetime(2024, 1, 5, 12)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job after its second commit to ``output``, then restarts it."""

    def run_with_restart(job, table_name: str, output: str, *inputs) -> None:
        create_marker = Folder.create_marker
        commit_counter = count(1)

        def fail_after_second_commit(folder: Folder, *marker_args: str) -> bool:
            created = create_marker(folder, *marker_args)
            if folder.path.endswith(f"/{output}/commits") and next(commit_counter) == 2:
                raise Stopped
            return created

        monkeypatch.setattr(Folder, "create_marker", fail_after_second_commit)
        stream = replay(spark, table_path(awkward_dir, table_name), TABLES[table_name])
        schedule = Schedule(f"{tmp_path}/progress")
        with pytest.raises(StreamingQueryException, match="Stopped"):
            await_all(job.start(stream, *inputs, schedule))
        await_all(job.start(stream, *inputs, schedule))

    return run_with_restart


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new feed file to the landing directory and runs a job.

    Each record is (review_id, stars, posted_hours, fetched_hours), with times in hours after noon.
    """
    landing_dir = tmp_path / "landed"
    file_counter = count()
    landing_dir.mkdir()

    def make_feed_row(
        review_id: int,
        stars: int,
        posted_hours: float,
        fetched_hours: float,
        app="beta",
    ) -> tuple:
        timestamps = (
            NOON + timedelta(hours=hours) for hours in (posted_hours, fetched_hours)
        )
        return review_id, app, "en", "et", "text", stars, *timestamps

    def write_and_process_batch(job, records: list[tuple], *inputs) -> None:
        batch = arrow_table(REVIEW_FEED, [make_feed_row(*record) for record in records])
        index = next(file_counter)
        pq.write_table(batch, landing_dir / f"{index}.parquet")
        # Backdate each file to a month before the previous one to simulate an archive backfill.
        os.utime(
            landing_dir / f"{index}.parquet",
            (NOON.timestamp() - index * 30 * 86400,) * 2,
        )
        feed = read_stream(spark, str(landing_dir), REVIEW_FEED)
        await_all(job.start(feed, *inputs, Schedule(f"{tmp_path}/progress")))

    return write_and_process_batch


def assert_each_review_once(cleaned_df, data_dir: str) -> None:
    groups = run_sql(
        f"""WITH {sql_parts.TAGGED_FEED}
            SELECT bank, review, rating, posted_at, posted_at::DATE::TEXT, source, list(review_id)
            FROM tagged_feed WHERE {sql_parts.IN_LOCALE} AND {sql_parts.IS_COMPLETE}
            GROUP BY ALL""",
        data_dir,
    )
    ids_by_key = {group[:-1]: group[-1] for group in groups}
    for *dedup_key, review_id in rows(
        cleaned_df, *cleaned_df.drop("review_id").columns, "review_id"
    ):
        assert review_id in ids_by_key.pop(tuple(dedup_key))
    assert groups and not ids_by_key


def test_late_complaint_merges_two_bursts(spark, tmp_path, deliver):
    job = ComplaintBursts(spark, str(tmp_path))
    deliver(job, [(1, 1, 0, 9), (2, 2, 2, 9), (3, 1, 6, 9), (4, 1, 6, 9), (5, 5, 4, 9)])
    assert rows(job.bursts(), "complaint_count") == [(2,), (2,)]
    deliver(job, [(6, 1, 4, 5000), (1, 1, 0, 5000)])
    assert rows(job.bursts()) == [("beta", NOON, NOON + timedelta(hours=6), 5)]


def test_late_positive_review_retracts_alert(spark, tmp_path, deliver):
    job = PainPointAlerts(spark, str(tmp_path))
    deliver(job, [(1, 1, 0, 1), (2, 1, 0, 1), (3, 2, 0, 1), (4, 5, 0, 1)])
    assert job.alerts().count() == 4
    deliver(job, [(5, 5, -1, 5000)])
    assert rows(job.alerts()) == [("beta", NOON, 4, 3)]


def test_edit_updates_rating_and_stale_fetch_is_ignored(spark, tmp_path, deliver):
    job = CurrentRatings(spark, str(tmp_path))
    deliver(job, [(1, 1, 0, 1, "alpha"), (2, 4, 0, 9)])
    deliver(job, [(1, 5, 0, 2), (2, 1, 0, 1)])
    assert rows(job.figures.read().drop("rating_sum")) == [("beta", 2, 2, 4.5, 0)]


def test_starting_stream_preserves_session_config(spark, tmp_path, deliver):
    original_conf = spark.conf.getAll
    deliver(PainPointAlerts(spark, str(tmp_path)), [])
    assert spark.conf.getAll == original_conf


def test_state_partitions_follow_schedule_unless_set_in_session(
    spark, awkward_dir, tmp_path, setting
):
    def count_state_partitions(run_name: str) -> int:
        feed = replay(
            spark, table_path(awkward_dir, "review_feed"), REVIEW_FEED, batches=1
        )
        job = PainPointAlerts(spark, f"{tmp_path}/{run_name}")
        await_all(
            job.start(feed, Schedule(f"{tmp_path}/{run_name}/progress", partitions=2))
        )
        return len(list(tmp_path.glob(f"{run_name}/progress/*/state/0/[0-9]*")))

    setting("spark.sql.shuffle.partitions", "3")
    assert count_state_partitions("chosen") == 3
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert count_state_partitions("unset") == 2
