"""Tests for the batch jobs: outputs, out-of-order batches, idempotency and recovery after interruption."""

import shutil
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from campanel import Extracts
from campanel.functions.csv_fields import NULL_MARKERS
from campanel.jobs import backfill, ingest, publish, releases, revisions
from campanel.plans import deliveries
from campanel.plans.decisions import decision_counts
from campanel.plans.panel import PANEL_COLUMNS, PANEL_SOURCES
from campanel.queries.maintenance import panel_release_diff
from campanel.session import overriding
from campanel.sources.folders import Folder
from campanel.sources.schemas import SCHEMAS, SourceError
from campanel.sources.stored_table import StoredTable
from tests.awkward_extracts import HEADER, write_extracts
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    collect_sorted,
    run_sql,
)


@pytest.fixture
def extracts(spark, awkward_dir) -> Extracts:
    return Extracts(spark, awkward_dir)


def make_out_of_order_batches_with_replay(df, id_column: str):
    return [df.where(col(id_column) % 3 == batch_id) for batch_id in (2, 0, 1, 2)]


def test_publish_three_tables_from_csv_overwrites_existing_output(
    spark, sample_dir, tmp_path
):
    for name in (*PANEL_SOURCES, "regulator_outcomes", "provider_register"):
        source_pdf = pd.read_parquet(
            f"{sample_dir}/{name}.parquet", dtype_backend="numpy_nullable"
        )
        source_pdf = source_pdf.drop(columns=list(SCHEMAS[name].optional)).iloc[:, ::-1]
        source_pdf.to_csv(
            tmp_path / f"{name}.csv",
            index=False,
            lineterminator="\r\n",
            encoding="utf-8-sig",
        )
    output_dir = tmp_path / "output"
    (output_dir / "raw").mkdir(parents=True)
    (output_dir / "raw" / "earlier.csv").write_text("left,by\nan,earlier run\n")

    tables = publish.publish_three_tables(
        Extracts(spark, str(tmp_path)), str(output_dir)
    )

    assert_same_rows(tables["raw"], run_sql("panel_raw", sample_dir))
    # In CSV, outcome text that is empty or a null marker is read as null, so it does not count as a condition.
    outcomes_df, register_df = Extracts(spark, sample_dir).require(
        "regulator_outcomes", "provider_register"
    )
    assert_same_rows(
        tables["decisions"],
        decision_counts(outcomes_df.replace(list(NULL_MARKERS), None), register_df),
    )
    assert all(
        list(pd.read_csv(part_file)) == PANEL_COLUMNS
        for part_file in output_dir.glob("raw/*.csv")
    )
    keys = (
        pd.concat(map(pd.read_csv, sorted(output_dir.glob("decisions/*.csv"))))
        .iloc[:, :3]
        .values.tolist()
    )
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "job", [publish.publish_analysis_table, publish.publish_three_tables]
)
def test_publish_fails_before_writing_when_required_column_is_missing(
    spark, extracts, awkward_dir, tmp_path, job
):
    source_overrides = {
        "regulator_outcomes": extracts["regulator_outcomes"].drop("title")
    }
    with pytest.raises(
        SourceError, match="regulator_outcomes lacks required columns: title"
    ):
        job(Extracts(spark, awkward_dir, source_overrides), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_strict_years_rejects_unparseable_year(extracts, tmp_path):
    with pytest.raises(SourceError, match="no readable year"):
        publish.publish_analysis_table(extracts, str(tmp_path), strict_years=True)


def test_control_totals_scan_each_table_once(spark, empty_dir, tmp_path, capsys):
    known_cohort_rows = [
        ("k", "domestic", 1.5),
        ("k", "domestic", 1.5),
        (None, "domestic", None),
        ("ké", "overall", float("nan")),
    ]
    unknown_cohort_rows = [("k", "Domestic", 8.0), ("k", None, 8.0)]
    attrition_df = make_df(
        spark,
        SCHEMAS["attrition_cohorts"].ddl,
        *known_cohort_rows,
        *unknown_cohort_rows,
    )
    totals_df = ingest.ingest_extracts(
        Extracts(spark, empty_dir, {"attrition_cohorts": attrition_df}), str(tmp_path)
    )
    totals_df.explain()
    n_scans = capsys.readouterr().out.count("FileScan")

    assert collect_sorted(totals_df.where("source_name LIKE 'attrition%'")) == [
        ("attrition_all", "attrition_rate", 1, 1, 0),
        ("attrition_all", "code_year", 1, 0, 2),
        ("attrition_dom", "attrition_rate", 3, 1, 3),
        ("attrition_dom", "code_year", 3, 1, 2),
        ("attrition_int", "attrition_rate", 0, 0, 0),
        ("attrition_int", "code_year", 0, 0, 0),
    ]
    assert (totals_df.count(), n_scans) == (59, len(ingest.SOURCE_TABLES))


def test_ingest_from_folder_matches_ingest_from_table(spark, extracts, tmp_path):
    inbox_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    inbox_dir.mkdir()
    for file in extracts["load_files"].collect():
        (inbox_dir / f"{file.file_id}.csv").write_bytes((file.csv_text or "").encode())

    def ingest_and_collect(chunks) -> list[list[tuple]]:
        return [
            collect_sorted(df.drop("file_id", "submitted_at"))
            for df in ingest.ingest_load_files(chunks, str(output_dir))
        ]

    load_rows, quarantine_rows = ingest_and_collect(
        deliveries.chunk_files_from_table(extracts["load_files"])
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        folder_chunks = deliveries.chunk_files_from_folder(spark, str(inbox_dir))
    assert ingest_and_collect(folder_chunks) == [load_rows, quarantine_rows]
    assert {reason for _, reason in quarantine_rows} == set(
        deliveries.REJECTION_REASONS
    )
    assert (output_dir / "load" / "ref_year=2015").is_dir()

    audit_df = deliveries.build_file_audit(
        deliveries.list_files(spark, str(inbox_dir)),
        deliveries.parse_records(folder_chunks),
    )
    assert audit_df.agg(F.sum("n_accepted")).first()[0] == len(load_rows)


@pytest.mark.parametrize("n_records", [999, 1000, 1001, 2500])
def test_no_records_are_lost_at_chunk_boundaries(spark, n_records):
    csv_text = "\n".join([HEADER, *(f"k,{i},2015,a,b,c,1" for i in range(n_records))])
    files_df = make_df(
        spark, SCHEMAS["load_files"].ddl, (1, "large.csv", None, csv_text)
    )
    records_df = deliveries.parse_records(deliveries.chunk_files_from_table(files_df))
    assert collect_sorted(records_df.select("provider_code", "reason")) == [
        (i, None) for i in range(n_records)
    ]


def test_large_file_is_parsed_across_multiple_tasks(spark):
    csv_text = "\n".join(
        [HEADER, *(f"k,{i},2015,a,b,c,{i * i}" for i in range(100_000))]
    )
    files_df = make_df(
        spark, SCHEMAS["load_files"].ddl, (1, "large.csv", None, csv_text)
    )
    with overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        assert (
            largest_task_share(
                deliveries.parse_records(deliveries.chunk_files_from_table(files_df))
            )
            < 0.3
        )


def test_validation_splits_valid_and_invalid_rows_without_data_loss(extracts, tmp_path):
    load_df, providers_df = extracts.require("student_load", "providers")
    ingest.validate_load(load_df.limit(100), providers_df, str(tmp_path))
    valid_df, invalid_df = ingest.validate_load(load_df, providers_df, str(tmp_path))
    assert_same_rows(valid_df.union(invalid_df.drop("reasons")), load_df)


def test_staff_merge_handles_out_of_order_and_replayed_revisions(
    spark, extracts, awkward_dir, tmp_path
):
    table = StoredTable(spark, str(tmp_path), max_changes=2)
    revisions.init_staff_table(table, extracts["academic_staff"])
    for batch_df in make_out_of_order_batches_with_replay(
        extracts["staff_revisions"], "revision_id"
    ):
        revisions.merge_staff_revisions(table, batch_df)
    assert_same_rows(
        revisions.current_staff_returns(table),
        run_sql("staff_revisions_upsert", awkward_dir),
    )


def test_out_of_order_panel_refreshes_write_only_revised_rows(
    spark, extracts, awkward_dir, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    revisions.init_panel_table(table, extracts)
    for batch_df in make_out_of_order_batches_with_replay(
        extracts["staff_revisions"], "revision_id"
    ):
        revisions.refresh_panel(table, batch_df)
    assert_same_rows(
        revisions.current_panel(table),
        run_sql("panel_incremental_refresh", awkward_dir),
    )

    _, *change_dirs, replay_dir = table.live_folders()
    assert (
        spark.read.parquet(*change_dirs)
        .join(extracts["staff_revisions"], "code_year", "anti")
        .isEmpty()
    )
    assert spark.read.parquet(replay_dir).isEmpty()


def test_load_merge_handles_out_of_order_and_replayed_resubmissions(
    spark, extracts, awkward_dir, tmp_path
):
    load_table = StoredTable(spark, f"{tmp_path}/load")
    quarantine_table = StoredTable(spark, f"{tmp_path}/quarantine")
    revisions.init_load_table(load_table, extracts["student_load"])
    for batch_df in make_out_of_order_batches_with_replay(
        extracts["load_files"], "file_id"
    ):
        revisions.merge_load_files(
            load_table, quarantine_table, deliveries.chunk_files_from_table(batch_df)
        )
    assert_same_rows(
        revisions.load_by_source(load_table),
        run_sql("load_resubmission_merge", awkward_dir),
    )

    expected = (
        run_sql("delivered_records", awkward_dir)
        .select(["file_id", "reason"])
        .drop_null()
    )
    assert_same_rows(quarantine_table.read().drop("record"), expected)


def test_backfill_resumes_after_interruption_and_can_rerun_single_year(
    spark, extracts, awkward_dir, tmp_path, monkeypatch
):
    def list_files_by_partition() -> dict[str, set[Path]]:
        return {
            partition.name: set(partition.iterdir())
            for partition in tmp_path.glob("ref_year=*")
        }

    def fail_on_2016_partition(folder, staged, name):
        if name == "ref_year=2016":
            raise InterruptedError
        original_swap_in(folder, staged, name)

    years = list(range(2013, 2019))
    table_path = str(tmp_path)
    original_swap_in = Folder.swap_in
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "swap_in", fail_on_2016_partition)
        backfill.backfill_panel(extracts, table_path, years)
    assert backfill.backfill_panel(extracts, table_path, years, years_per_pass=2) == [
        2016,
        2017,
        2018,
    ]

    files_before = list_files_by_partition()
    assert backfill.backfill_panel(extracts, table_path, [2014]) == [2014]
    assert [
        partition
        for partition, files in list_files_by_partition().items()
        if files != files_before[partition]
    ] == ["ref_year=2014"]
    assert_same_rows(
        backfill.read_backfilled_panel(spark, table_path),
        run_sql("panel_raw", awkward_dir),
    )


def test_backfill_rejects_zero_years_per_pass(extracts, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        backfill.backfill_panel(extracts, str(tmp_path), [2015], years_per_pass=0)


def test_empty_panel_is_published_as_header_only_csv(spark, empty_dir, tmp_path):
    summary_df = publish.describe_outputs(
        publish.publish_three_tables(Extracts(spark, empty_dir), str(tmp_path))
    )
    counts = collect_sorted(summary_df.groupBy("output_name", "n_rows").count())
    assert counts == [("decisions", 0, 11), ("imputed", 0, 27), ("raw", 0, 34)]
    assert len(pd.read_csv(next(tmp_path.glob("imputed/*.csv"))).columns) == 27


def test_reads_delivered_files_recursively_and_raises_on_hidden_files(spark, tmp_path):
    (tmp_path / "late" / "may").mkdir(parents=True)
    (tmp_path / "_SUCCESS").touch()
    for name in ("a.csv", "late/may/b.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{name},1,2015,a,b,c,1\n")
    records_df = deliveries.parse_records(
        deliveries.chunk_files_from_folder(spark, str(tmp_path))
    )
    assert collect_sorted(records_df.select("code_year")) == [
        ("a.csv",),
        ("late/may/b.csv",),
    ]
    assert deliveries.list_files(spark, str(tmp_path)).count() == 2

    (tmp_path / "late" / "_x.csv").write_text(HEADER)
    with pytest.raises(SourceError, match=r"late/_x\.csv"):
        deliveries.chunk_files_from_folder(spark, str(tmp_path))


def test_release_diff_lists_changed_values(spark, tmp_path):
    key = ("1-2015", 1, 2015)
    timestamp = datetime(2016, 1, 1)
    tables = {
        "providers": [(1, "A", "P1", None, None, None, None, None, None)],
        "success_overall": [(*key, "A", 80.0), ("1-2016", 1, 2016, "A", 81.0)],
        "student_load": [
            (1, *key, "C", "Undergrad", "Domestic", "06 Health", 40.0, timestamp)
        ],
        "load_files": [
            (
                1,
                "a.csv",
                timestamp,
                f"{HEADER}\n1-2015,1,2015,Undergrad,Domestic,07 Education,60",
            )
        ],
        "academic_staff": [(*key, "A", 4.0, 3.0, None, 2.0, "2")],
        "staff_revisions": [
            (1, *key, "A", 4.0, 3.0, 1.0, None, "np", False, timestamp)
        ],
    }
    assert [
        change[1:]
        for change in collect_sorted(
            panel_release_diff(spark, write_extracts(tmp_path, tables))
        )
    ] == [
        ("eftsl_sum", "changed", 40, 60, None, None),
        ("primary_bfoe", "changed", None, None, "health", "education"),
        ("senior_fte", "filled", None, 1, None, None),
        ("senior_headcount", "emptied", 2, None, None, None),
        ("senior_prop", "filled", None, 0.25, None, None),
        ("ssr_all", "changed", 10, 15, None, None),
    ]


def test_release_diff_matches_diff_of_sql_reference_panels(
    spark, awkward_dir, tmp_path
):
    shutil.copytree(awkward_dir, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        run_sql("staff_revisions_upsert", awkward_dir),
        tmp_path / "academic_staff.parquet",
    )
    with duckdb.connect() as connection:
        connection.register("records", run_sql("delivered_records", awkward_dir))
        connection.register("merged", run_sql("load_resubmission_merge", awkward_dir))
        connection.sql(f"""
            WITH restated AS (SELECT code_year, source_file_id AS file_id FROM merged WHERE file_id IS NOT NULL)
            FROM '{awkward_dir}/student_load.parquet' ANTI JOIN restated USING (code_year)
            UNION ALL BY NAME FROM records SEMI JOIN restated USING (code_year, file_id) WHERE reason IS NULL
        """).write_parquet(f"{tmp_path}/student_load.parquet")

    def aggregate_panel_by_key(data_dir: str) -> dict:
        aggregates = {}
        for key, group in (
            run_sql("panel_raw", data_dir).to_pandas().groupby("code_year")
        ):
            aggregates[key, "n_rows"] = len(group)
            for column in group.dropna(axis=1, how="all"):
                values = group[column].dropna()
                aggregates[key, column] = (
                    ",".join(sorted(set(values)))
                    if values.dtype == object
                    else values.mean()
                )
        return aggregates

    old_values = aggregate_panel_by_key(awkward_dir)
    new_values = aggregate_panel_by_key(str(tmp_path))
    expected = {
        cell
        for cell in old_values | new_values
        if old_values.get(cell) != pytest.approx(new_values.get(cell), abs=1e-9)
    }
    changes = {
        (row.code_year, row.column_name): row
        for row in panel_release_diff(spark, awkward_dir).collect()
    }
    assert len(expected) > 100 and set(changes) == expected
    for cell, (*_, old_number, new_number, old_text, new_text) in changes.items():
        assert (old_text or old_number, new_text or new_number) == pytest.approx(
            (old_values.get(cell), new_values.get(cell))
        )


def test_compare_releases_handles_duplicate_null_and_missing_keys(spark, tmp_path):
    inf = float("inf")
    old_records = [
        (None, 1.0, "b"),
        (None, 3.0, "É"),
        ("close", 1e6, ""),
        ("gone", None, None),
        ("huge", inf, ""),
    ]
    new_records = [(None, 2.0, name) for name in "ÉbZ"] + [
        ("close", 1e6 + 1e-4, None),
        ("huge", 1e300, ""),
    ]
    for name, records in [("old", old_records), ("new", new_records)]:
        make_df(
            spark, "code_year string, x double, name string", *records
        ).write.parquet(f"{tmp_path}/{name}")
    assert collect_sorted(
        releases.compare_releases(
            spark, f"{tmp_path}/old", f"{tmp_path}/new", str(tmp_path)
        )
    ) == [
        ("close", "name", "emptied", None, None, "", None),
        ("gone", "n_rows", "changed", 1, 0, None, None),
        ("huge", "x", "changed", inf, 1e300, None, None),
        (None, "n_rows", "changed", 2, 3, None, None),
        (None, "name", "changed", None, None, "b,É", "Z,b,É"),
    ]
    assert releases.compare_releases(
        spark, f"{tmp_path}/old", f"{tmp_path}/old", str(tmp_path)
    ).isEmpty()
