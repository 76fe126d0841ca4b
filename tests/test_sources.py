"""Tests for reading extracts, CSV round trips and stored tables. All file contents are synthetic."""

import gzip
import os
import random
import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from campanel import Extracts
from campanel.functions.csv_fields import NULL_MARKERS
from campanel.jobs.ingest import read_outcomes_snapshot
from campanel.session import overriding
from campanel.sources import csv_files, csv_records
from campanel.sources.csv_files import read_csv
from campanel.sources.folders import Folder, VersionLog
from campanel.sources.outputs import publish_csv
from campanel.sources.schemas import SCHEMAS, SourceError, SourceSchema
from campanel.sources.scratch import materialize, rebalance_if_skewed
from campanel.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    collect_sorted,
    count_rows_read,
)

NOTES_SCHEMA = SourceSchema({"id": "int", "note": "string"})
FREE_TEXT_NOTES_SCHEMA = replace(NOTES_SCHEMA, has_free_text=True)


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_publish_csv_round_trips_special_characters(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "#",
        "é",
        "🎓",
        "\ufeff",
        "NA",
        "\x00",
        "\x1a",
    ]

    def generate_note() -> str | None:
        return (
            "".join(rng.choices(tokens, k=rng.randint(0, 4)))
            if rng.random() < 0.9
            else None
        )

    records = [
        (
            generate_note(),
            rng.choice([None, 1e-7, 0.1 + 0.2]),
            rng.choice([None, True]),
            generate_note(),
        )
        for _ in range(3000)
    ]
    records.append(("long" * 50_000, 1, False, ""))
    df = make_df(spark, "first string, x double, flag boolean, last string", *records)
    assert collect_sorted(
        publish_csv(Folder(spark, tmp_path), {"out": df})["out"]
    ) == collect_sorted(df)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_outcomes_snapshot_round_trips_except_for_null_markers(
    spark, request, folder, tmp_path
):
    outcomes_df = Extracts(spark, request.getfixturevalue(folder))["regulator_outcomes"]
    csv_files.write_csv(outcomes_df, f"{tmp_path}/snapshot")
    assert_same_rows(
        read_outcomes_snapshot(spark, f"{tmp_path}/snapshot"),
        outcomes_df.replace(list(NULL_MARKERS), None),
    )


def test_csv_columns_are_resolved_by_name_across_layouts(spark, tmp_path):
    files = {
        "plain.csv": "id,note\n1, padded \n\n2,NA\n",
        "odd [name] 100%+.csv": '\ufeff"NOTE",extra,ID\r\n"a, ""b""",x,3\r\n',
        "breaks.csv": 'id,note\r\n4,"one\r\ntwo\nthree"\r\n5,\\\r\n',
        "header only.csv": "note,id",
        "empty.csv": "",
    }
    expected = [
        (1, " padded "),
        (2, None),
        (3, 'a, "b"'),
        (4, "one\r\ntwo\nthree"),
        (5, "\\"),
    ]
    assert (
        collect_sorted(read_csv(spark, write_files(tmp_path, files), NOTES_SCHEMA))
        == expected
    )


@pytest.mark.parametrize("note", ['"a,b"', '"a\nb"'])
def test_csv_is_read_in_parallel_even_with_multiline_fields(spark, tmp_path, note):
    path = write_files(
        tmp_path,
        {"large.csv": "id,note\n" + "".join(f"{i},{note}\n" for i in range(2000))},
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, path, NOTES_SCHEMA)
        assert largest_task_share(df) < 0.3
        assert collect_sorted(df) == [(i, note.strip('"')) for i in range(2000)]


@pytest.mark.parametrize("block_size", ["200", "1m"])
@pytest.mark.parametrize("quoted", ["a b", "a\nb"])
def test_unescaped_quotes_and_mixed_line_endings_are_parsed_consistently(
    spark, tmp_path, block_size, quoted
):
    fields = {
        f'"{quoted}"': quoted,
        "c": "c",
        "NA": None,
        '5" disk': '5" disk',
        'say "hi"': 'say "hi"',
        ' "x': ' "x',
    }
    rng = random.Random(3)
    sampled_fields = rng.choices(list(fields), k=150)
    records = "".join(
        f"{i},{field}" + rng.choice(["\n", "\r\n", "\n \n"])
        for i, field in enumerate(sampled_fields)
    )
    path = write_files(
        tmp_path, dict.fromkeys(["a.csv", "b.csv"], f"\nid,note\n{records}")
    )
    conf = {
        "spark.sql.files.maxPartitionBytes": block_size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overriding(spark, conf | {"spark.sql.files.maxPartitionNum": "1"}):
        rows = collect_sorted(read_csv(spark, path, NOTES_SCHEMA))
    assert (
        rows[::2]
        == rows[1::2]
        == [(i, fields[field]) for i, field in enumerate(sampled_fields)]
    )


@pytest.mark.parametrize("last_line", ["9,plain", '9,"quoted"'])
def test_unclosed_quote_raises_source_error(spark, tmp_path, monkeypatch, last_line):
    monkeypatch.setattr(
        csv_records, "_LONGEST_RECORD_BYTES", 2000 if "quoted" in last_line else 10**6
    )
    path = write_files(
        tmp_path, {"open.csv": 'id,note\n1,"open\n' + "2,plain\n" * 1000 + last_line}
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        with pytest.raises(SourceError, match=r"not closed in .*open\.csv"):
            read_csv(spark, path, NOTES_SCHEMA)


def test_snapshot_is_scanned_once_for_headers_and_quotes_and_once_for_records(
    spark, tmp_path
):
    header = ",".join(SCHEMAS["regulator_outcomes"].types)
    records = "".join(f'{i},,,,"one\ntwo",,,\n' for i in range(500))
    path = write_files(
        tmp_path, {"header only.csv": header, "outcomes.csv": f"{header}\n{records}"}
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert (
            count_rows_read(spark, lambda: read_outcomes_snapshot(spark, path))
            == 2 * 1002
        )


@pytest.mark.parametrize(("n_spanning", "n_plain"), [(300, 5), (20, 600)])
def test_multiline_free_text_is_preserved_with_mixed_file_layouts(
    spark, tmp_path, n_spanning, n_plain
):
    multiline_rows = [
        (i % 7 or None, f'{i}\r\n\n"id", note' * (i % 3) or None)
        for i in range(n_spanning)
    ]
    quoted_records = "".join(
        f'{key or ""},"{(note or "").replace('"', '""')}"\r\n'
        for key, note in multiline_rows
    )
    files = {
        "odd [name] 100%+.csv": "\n" * 9 + f"id,note\r\n{quoted_records}",
        "plain.csv": "\ufeffNOTE,id\n" + 'a 5" disk,1.0\n \r \n' * n_plain,
        "return.csv": 'id,extra,note\n2,,"a\rb"',
        "blank.csv": " \n\n",
        "empty.csv": "",
    }
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "latin.csv.gz").write_bytes(
        gzip.compress(b'id,note,caf\xe9\n3,"x\ny",\n')
    )
    expected = [
        *multiline_rows,
        *[(1, 'a 5" disk')] * n_plain,
        (2, "a\rb"),
        (3, "x\ny"),
    ]
    # With a file open cost of zero, split boundaries depend on the total size of all files in the scan.
    conf = {
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with overriding(spark, conf):
        for schema in (NOTES_SCHEMA, FREE_TEXT_NOTES_SCHEMA):
            result_df = read_csv(spark, write_files(tmp_path, files), schema)
            assert collect_sorted(result_df) == collect_sorted(
                make_df(spark, NOTES_SCHEMA.ddl, *expected)
            )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ('id,note\n1,"open\n2,plain\n', r"not closed in .*a\.csv"),
        ('title\nid,note\n1,"a\nb"\n', r"a\.csv lacks required columns: id, note"),
        (" \n", "holds no CSV file with a header"),
    ],
)
def test_malformed_free_text_csv_fails_fast(spark, tmp_path, content, fault):
    with pytest.raises(SourceError, match=fault):
        read_csv(
            spark, write_files(tmp_path, {"a.csv": content}), FREE_TEXT_NOTES_SCHEMA
        )


def test_read_lines_short_circuits_regex_for_plain_lines(spark, tmp_path, capsys):
    # Flags per line: (is blank, ends inside quotes when starting outside, ends inside quotes when starting inside).
    expected_flags = {
        "": (True, False, True),
        " \t\x00\r": (True, False, True),
        " a": (False, False, True),
        "!": (False, False, True),
        "\xa0": (False, False, True),
        'a",b': (False, False, False),
        'a""b': (False, False, True),
        'a,"b': (False, True, False),
    }
    lines_df = csv_records.read_lines(
        spark, write_files(tmp_path, {"a.csv": "\n".join(expected_flags)})
    )
    rows = lines_df.select(
        "value", "blank", "inside_from_outside", "inside_from_inside"
    ).collect()
    assert {row.value: row[1:] for row in rows} == expected_flags
    lines_df.explain()
    plan_text = capsys.readouterr().out
    assert re.search(r"< !\) AND RLIKE", plan_text) and re.search(
        r'NOT Contains\(value#\d+, "\) OR', plan_text
    )


def test_header_detection_does_not_sort_data_lines(spark, tmp_path, capsys):
    csv_files._detect_file_layouts(
        spark, write_files(tmp_path, {"a.csv": "id,note\n1,x\n"}), NOTES_SCHEMA, None
    ).explain()
    first_stage = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_integer_columns_accept_only_zero_fractional_part(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv": "id,note\n2015.0,1.0\n-7.00,x\n3,x\n",
            "b.csv": "id,note\n2015.5,x\n",
        },
    )
    assert collect_sorted(read_csv(spark, f"{tmp_path}/a.csv", NOTES_SCHEMA)) == [
        (-7, "x"),
        (3, "x"),
        (2015, "1.0"),
    ]
    with pytest.raises(PySparkException, match=r"not a valid int: 2015\.5"):
        read_csv(spark, f"{tmp_path}/b.csv", NOTES_SCHEMA).collect()


def test_missing_numbers_are_null_and_duplicates_are_preserved(spark, tmp_path):
    records = [f"{marker},x" for marker in (*NULL_MARKERS, '""')] + ["7.0,", "7.0,"]
    path = write_files(tmp_path, {"a.csv": "\n".join(["id,note", *records])})
    assert collect_sorted(read_csv(spark, path, NOTES_SCHEMA)) == [(7, None)] * 2 + [
        (None, "x")
    ] * (len(NULL_MARKERS) + 1)


@pytest.mark.parametrize("source", SCHEMAS)
def test_codegen_for_extract_casts_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys, source
):
    write_files(tmp_path, {f"{source}.csv": ",".join(SCHEMAS[source].types)})
    Extracts(spark, str(tmp_path), keep_parsed=False)[source].explain("codegen")
    method_bytes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_bytes)) < 8000


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_fields_may_span_lines_and_blocks(spark, tmp_path, ending):
    rng = random.Random(8)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\r", "\\"]
    notes = ["".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(900)]
    notes.insert(400, 'spans "many" blocks\n\n' * 400)
    records = [f'{i},"{note.replace('"', '""')}"' for i, note in enumerate(notes)]
    lines = ["\ufeffid,note", "-1,bare", *records[:9], "", *records[9:]]
    path = write_files(tmp_path, {"large.csv": ending.join(lines)})

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert collect_sorted(read_csv(spark, path, NOTES_SCHEMA)) == [
            (-1, "bare"),
            *enumerate(notes),
        ]


def test_read_csv_rejects_invalid_headers_and_values(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.csv": "id,note\n<5,x\n",
            "b.csv": "id,remark\n1,x\n",
            "c.csv": "id,note,ID\n",
        },
    )
    with pytest.raises(SourceError, match=r"b\.csv lacks required columns: note"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)
    with pytest.raises(SourceError, match="more than once: id"):
        read_csv(spark, f"{tmp_path}/c.csv", NOTES_SCHEMA)
    with pytest.raises(PySparkException, match="id is not a valid int: <5"):
        read_csv(spark, f"{tmp_path}/a.csv", NOTES_SCHEMA).collect()


def test_extracts_support_views_column_aliases_and_per_cohort_files(spark, tmp_path):
    write_files(
        tmp_path, {"provider_register.csv": "Id,provider_name,Category\nP1,n,c\n"}
    )
    write_files(tmp_path, {"dom.txt": "code_year,success_rate\nk,1\n"})
    make_df(
        spark, "success_rate float, code_year string", (float("nan"), "k")
    ).createOrReplaceTempView("overseas")
    cohort_locations = {
        "domestic": f"csv:{tmp_path}/dom.txt",
        "international": "table:overseas",
    }
    extracts = Extracts(
        spark,
        str(tmp_path),
        {"success_cohorts": cohort_locations},
        aliases={"Id": "provider_id"},
    )

    assert collect_sorted(extracts["provider_register"]) == [("P1", "n", "c")]
    assert collect_sorted(extracts["success_cohorts"]) == [
        ("k", "domestic", 1.0),
        ("k", "international", None),
    ]
    with pytest.raises(SourceError, match="has no providers"):
        extracts.require("providers")
    with pytest.raises(SourceError, match="cannot open providers"):
        Extracts(spark, locations={"providers": f"{tmp_path}/absent.csv"}).require(
            "providers"
        )


def test_publish_csv_keeps_previous_output_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    publish_csv(folder, {"a": spark.range(3), "b": spark.range(3)})
    failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS id")
    with pytest.raises(Exception, match="stopped"):
        publish_csv(folder, {"a": spark.range(5), "b": failing_df})
    assert spark.read.csv(folder / "a", header=True).count() == 3

    assert publish_csv(folder, {"a": spark.range(0)})["a"].count() == 0
    assert [file.read_text() for file in tmp_path.glob("a/*.csv")] == ["id\n"]
    assert (
        spark.read.csv(str(next(tmp_path.glob("_replaced/*/a"))), header=True).count()
        == 3
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_local_application_removes_scratch_folder_on_exit(tmp_path):
    script = (
        "from campanel import build_session; from campanel.sources.scratch import scratch_folder;"
        "print(scratch_folder(build_session('local[1]')))"
    )
    # Override SPARK_CONF_DIR because the installation's defaults may set a checkpoint directory.
    env_overrides = {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)}
    env = {**os.environ, **env_overrides, "PYTHONPATH": os.pathsep.join(sys.path)}
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], env=env, text=True, timeout=300
    )
    assert f"{tmp_path}/campanel-" in stdout and not list(tmp_path.glob("campanel-*"))


def test_rows_skewed_into_one_small_file_are_rebalanced_only_once(spark):
    skewed_df = materialize(
        spark.range(400_000, numPartitions=1).select(lit(1.5).alias("x"))
    )
    rebalanced_df = rebalance_if_skewed(skewed_df, 400_000)
    assert (
        largest_task_share(skewed_df) == 1 and largest_task_share(rebalanced_df) < 0.3
    )
    assert (
        rebalanced_df.count() == 400_000
        and rebalance_if_skewed(rebalanced_df, 400_000) is rebalanced_df
    )


def test_version_log_returns_latest_entry_and_rejects_conflicting_commit(
    spark, tmp_path
):
    log = VersionLog(Folder(spark, tmp_path))
    for version in range(1, 12):
        previous_entry = log.newest()
        log.add({"n": -version}, after=previous_entry)
        assert log.newest() == {"n": -version, "version": version}
    with pytest.raises(FileExistsError):
        log.add({}, after=previous_entry)


@pytest.mark.parametrize("max_changes", [1, 20], ids=["compacting", "not compacting"])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, tmp_path, max_changes):
    def make_batch(*records):
        return make_df(spark, "key string, n int", *records)

    table = StoredTable(spark, str(tmp_path), max_changes)
    table.replace(
        make_batch(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), ["key"]
    )
    snapshot_df = table.read()
    table.upsert(
        make_batch(("a", 6), ("b", None), (None, 7), ("d", 8)),
        removed=col("n").isNull(),
    )
    table.upsert(make_batch(("d", None), ("e", 9), ("e", 9)), removed=col("n").isNull())
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr("'c' AS key", "int(raise_error('stopped')) AS n")
        )

    assert collect_sorted(table.read()) == [
        ("a", 6),
        ("c", 4),
        ("e", 9),
        ("e", 9),
        (None, 7),
    ]
    assert len(table.live_folders()) == (1 if max_changes == 1 else 3)
    assert collect_sorted(snapshot_df) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        ("c", 4),
        (None, 5),
    ]


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), max_changes=1)
    table.replace(spark.range(50_000).selectExpr("id", "id AS n"), ["id"])
    (base_folder,) = table.live_folders()
    for record in [(1, None), (2, -2), (2, -3)]:
        table.upsert(
            make_df(spark, "id long, n long", record), removed=col("n").isNull()
        )
    assert table.live_folders()[0] == base_folder and len(table.live_folders()) == 2
    assert collect_sorted(table.read().filter("id < 4")) == [(0, 0), (2, -3), (3, 3)]


@pytest.mark.parametrize("ids", [[], [5], [7, None, -3, 7]])
def test_append_records_key_range_without_rereading_rows(spark, tmp_path, ids):
    table = StoredTable(spark, str(tmp_path))
    batch_df = make_df(spark, "id long", *zip(ids))
    table.declare(batch_df.schema, ["id"])
    assert count_rows_read(spark, lambda: table.append(batch_df)) == 0
    keys = [key for key in ids if key is not None]
    expected_stats = (
        [{"lowest": min(keys), "highest": max(keys), "n_rows": len(ids)}] if ids else []
    )
    assert (
        list(VersionLog(Folder(spark, tmp_path)).newest()["extents"].values())
        == expected_stats
    )
    assert collect_sorted(table.read()) == collect_sorted(batch_df)


def test_compacted_folder_stats_count_each_row_once(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.declare(spark.range(0).schema, ["id"])
    for batch in range(6):
        table.append(spark.range(batch, 60, 6))
    (stats,) = VersionLog(Folder(spark, tmp_path)).newest()["extents"].values()
    assert stats == {"lowest": 0, "highest": 59, "n_rows": 60}


def test_appends_are_compacted_and_key_lookup_prunes_to_one_folder(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.declare(spark.range(0).schema, ["id"])
    for batch in range(50):
        table.append(spark.range(20 * batch, 20 * batch + 20, 2, numPartitions=1))
    assert len(table.live_folders()) <= 6 and collect_sorted(table.read()) == list(
        zip(range(0, 1000, 2))
    )

    matched_df = table.appended_among(
        make_df(spark, "id long", (730,), (731,), (5000,))
    )
    assert (
        collect_sorted(matched_df) == [(730,)]
        and len({Path(file).parent for file in matched_df.inputFiles()}) == 1
    )
