"""Streaming jobs match the batch results despite restarts and out-of-order input files."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from campanel import Extracts
from campanel.sources.folders import VersionLog
from campanel.sources.schemas import SCHEMAS, SourceError
from campanel.streaming import decisions, load
from campanel.streaming.feed import StreamConfig
from campanel.streaming.replay import replay
from tests.support import assert_same_rows, make_df, collect_sorted, run_sql

# SQL query name -> (streaming job, streaming source extract, static extracts).
JOBS = {
    "stream_load_dedup": (load.store_lines_once, "student_load", ()),
    "stream_load_features": (
        load.track_load_features,
        "student_load",
        ("academic_staff",),
    ),
    "stream_field_mix": (load.track_field_mix, "student_load", ()),
    "stream_daily_submissions": (load.track_daily_submissions, "student_load", ()),
    "stream_decision_counts": (
        decisions.track_decision_counts,
        "regulator_outcomes",
        ("provider_register",),
    ),
    "stream_adverse_alerts": (
        decisions.raise_adverse_alerts,
        "regulator_outcomes",
        ("providers",),
    ),
}


@pytest.fixture
def feed(spark, tmp_path) -> StreamConfig:
    (tmp_path / "inbox").mkdir()
    directories = (f"{tmp_path}/{name}" for name in ("inbox", "table", "checkpoint"))
    return StreamConfig(spark, *directories, files_per_batch=1, state_partitions=2)


def split_into_shuffled_batches(path: str) -> list:
    table = pq.read_table(path)
    shuffled_indices = random.Random(4).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[offset::3]) for offset in range(3)]


@pytest.mark.parametrize("name", JOBS)
def test_recovers_from_failure_between_commit_and_checkpoint(
    spark, awkward_dir, feed, monkeypatch, name
):
    job, source, static_sources = JOBS[name]
    static_dfs = Extracts(spark, awkward_dir).require(*static_sources)
    first_batch, second_batch, third_batch = split_into_shuffled_batches(
        f"{awkward_dir}/{source}.parquet"
    )
    original_add = VersionLog.add

    def fail_after_second_batch(log, document, after):
        original_add(log, document, after)
        if log.newest()["version"] == 3:
            raise InterruptedError("stopped")

    pq.write_table(first_batch, f"{feed.inbox}/1.parquet")
    pq.write_table(second_batch, f"{feed.inbox}/2.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionLog, "add", fail_after_second_batch)
        job(feed, *static_dfs).awaitTermination()

    pq.write_table(third_batch, f"{feed.inbox}/3.parquet")
    job(feed, *static_dfs).awaitTermination()
    assert_same_rows(feed.stored().read(), run_sql(name, awkward_dir))


def test_top_fields_are_inserted_replaced_and_retracted(spark, feed):
    batches = [
        ([("06 Health", 0.3)], ["health"]),
        ([("07 Education", 0.1), ("07 Education", 0.2)], ["education", "health"]),
        ([("07 Education", 1.0)], ["education"]),
        ([("07 Education", -1.3), ("06 Health", -0.3)], []),
    ]
    for batch_id, (loads, expected_fields) in enumerate(batches):
        rows = [
            (1, "1-2015", 1, 2015, None, None, None, field, eftsl, None)
            for field, eftsl in loads
        ]
        pq.write_table(
            make_df(spark, SCHEMAS["student_load"].ddl, *rows).toArrow(),
            f"{feed.inbox}/{batch_id}.parquet",
        )
        load.track_field_mix(feed).awaitTermination()
        assert collect_sorted(feed.stored().read().select("primary_bfoe")) == list(
            zip(expected_fields)
        )


def test_duplicate_and_empty_batches_leave_table_unchanged(spark, feed):
    def make_load_df(*ids: int):
        return make_df(
            spark,
            SCHEMAS["student_load"].ddl,
            *((line_id, *[None] * 9) for line_id in ids),
        )

    for batch_id, ids in enumerate(
        [(), (4, 9, 4), (9, 4), (), (1, 6, 9, 12, 12), (12, 1)]
    ):
        pq.write_table(make_load_df(*ids).toArrow(), f"{feed.inbox}/{batch_id}.parquet")
        load.store_lines_once(feed).awaitTermination()
    assert collect_sorted(feed.stored().read()) == collect_sorted(
        make_load_df(1, 4, 6, 9, 12)
    )
    assert len(feed.stored().live_folders()) == 2


def test_deduplication_fails_when_line_id_is_missing(awkward_dir, feed):
    load_table = pq.read_table(f"{awkward_dir}/student_load.parquet")
    pq.write_table(load_table.drop_columns("line_id"), f"{feed.inbox}/1.parquet")
    with pytest.raises(StreamingQueryException, match="has no line_id"):
        load.store_lines_once(feed).awaitTermination()
    assert feed.stored().read().isEmpty()


def test_append_sink_enables_aqe_skew_join_optimization(awkward_dir, feed):
    settings = []

    def capture_settings(batch_df):
        names = ("enabled", "forceOptimizeSkewedJoin")
        settings.extend(
            batch_df.sparkSession.conf.get(f"spark.sql.adaptive.{name}")
            for name in names
        )
        return batch_df

    pq.write_table(
        pq.read_table(f"{awkward_dir}/student_load.parquet"), f"{feed.inbox}/1.parquet"
    )
    feed.append_once(
        feed.read("student_load"), "line_id", capture_settings
    ).awaitTermination()
    assert settings == ["true"] * 4


def test_multi_file_extract_is_replayed_in_place(spark, awkward_dir, tmp_path):
    (tmp_path / "student_load").mkdir()
    for file_index, part in enumerate(
        split_into_shuffled_batches(f"{awkward_dir}/student_load.parquet")
    ):
        pq.write_table(part, tmp_path / "student_load" / f"{file_index}.parquet")

    def job(feed: StreamConfig):
        assert Path(feed.inbox) == tmp_path / "student_load"
        return load.store_lines_once(feed)

    result_df = replay(spark, str(tmp_path), "student_load", job)
    assert_same_rows(result_df, run_sql("stream_load_dedup", awkward_dir))


@pytest.mark.parametrize(
    ("n_files", "year_type"), [(1, "int64"), (2, "int64"), (3, "int64"), (3, "double")]
)
def test_year_column_is_cast_to_int_regardless_of_file_count(
    spark, awkward_dir, tmp_path, n_files, year_type
):
    load_table = pq.read_table(f"{awkward_dir}/student_load.parquet")
    load_table = load_table.drop_columns("ref_year").append_column(
        "Ref_Year", load_table["ref_year"].cast(year_type)
    )
    (tmp_path / "student_load").mkdir()
    for file_index in range(n_files):
        part = load_table.take(list(range(file_index, len(load_table), n_files)))
        pq.write_table(part, tmp_path / "student_load" / f"{file_index}.parquet")
    result_df = replay(
        spark, str(tmp_path), "student_load", load.track_daily_submissions
    )
    assert_same_rows(result_df, run_sql("stream_daily_submissions", awkward_dir))
    assert ("ref_year", "int") in result_df.dtypes


def test_missing_required_column_fails_at_startup(awkward_dir, feed):
    load_table = pq.read_table(f"{awkward_dir}/student_load.parquet")
    pq.write_table(load_table.drop_columns("eftsl"), f"{feed.inbox}/1.parquet")
    with pytest.raises(SourceError, match="lacks required columns: eftsl"):
        load.track_daily_submissions(feed)


def test_missing_required_column_fails_running_query(awkward_dir, feed):
    load_table = pq.read_table(f"{awkward_dir}/student_load.parquet")
    pq.write_table(load_table, f"{feed.inbox}/1.parquet")
    totals_df = (
        feed.read("student_load")
        .groupBy("ref_year")
        .sum("eftsl")
        .toDF("ref_year", "total")
    )
    pq.write_table(load_table.drop_columns("eftsl"), f"{feed.inbox}/2.parquet")
    with pytest.raises(
        StreamingQueryException, match="lacks the required column eftsl"
    ):
        feed.keep_current(totals_df, ["ref_year"]).awaitTermination()


@pytest.mark.parametrize("subfolder", ["ref_year=2015", "late/may"])
def test_files_in_subfolders_are_streamed(awkward_dir, feed, subfolder):
    load_table = pq.read_table(
        f"{awkward_dir}/student_load.parquet", filters=[("ref_year", "=", 2015)]
    )
    Path(feed.inbox, subfolder).mkdir(parents=True)
    pq.write_table(
        load_table.drop_columns(["ref_year"] * ("=" in subfolder)),
        f"{feed.inbox}/{subfolder}/1.parquet",
    )
    load.store_lines_once(feed).awaitTermination()
    assert collect_sorted(feed.stored().read().groupBy("ref_year").count()) == [
        (2015, len(load_table["line_id"].unique()))
    ]
