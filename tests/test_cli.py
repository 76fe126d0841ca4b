"""Tests that each CLI command runs its job and writes the expected output."""

import pytest

from campanel.cli import main
from campanel.jobs import revisions
from campanel.plans.panel import MEASURES
from campanel.sources.stored_table import StoredTable
from tests.support import assert_same_rows, collect_sorted, run_sql


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda *args: main([*args, "--data", awkward_dir, "--output", str(tmp_path)])


def test_multipliers_scale_published_non_university_staffing(spark, run, tmp_path):
    run("publish-analysis", "--sessional-multiplier", "0", "--ssr-multiplier", "-1")
    df = spark.read.csv(
        f"{tmp_path}/analysis_table",
        header=True,
        multiLine=True,
        escape='"',
        inferSchema=True,
    )
    means = df.toPandas().groupby("subsector")[["sessional_prop", "ssr_all"]].mean()
    assert (means.loc["university"] > 0).all()
    assert (
        means.loc["for_profit", "sessional_prop"] == 0
        and -30 < means.loc["for_profit", "ssr_all"] < -15
    )


def test_imputer_is_fitted_on_selected_years_and_applied_to_new_year(
    spark, run, tmp_path
):
    run("impute", "--years", "2014", "2015", "2016", "--max-rounds", "1")
    run("apply-imputer", "--imputer", str(tmp_path), "--years", "2017")
    for output, years in [("panel", {2014, 2015, 2016}), ("completed", {2017})]:
        pdf = spark.read.parquet(f"{tmp_path}/{output}").toPandas()
        assert set(pdf.ref_year) == years and pdf[MEASURES].notna().all(axis=None)


@pytest.mark.parametrize(
    ("command", "output", "statement"),
    [
        (["backfill"], "", "panel_raw"),
        (["ingest-load"], "load", "load_csv_ingest"),
        (["validate-load"], "quarantine", "load_validation"),
        (["query", "postgrad_share"], "postgrad_share", "postgrad_share"),
    ],
)
def test_command_writes_parquet_with_expected_row_count(
    spark, run, awkward_dir, tmp_path, command, output, statement
):
    run(*command)
    assert (
        spark.read.parquet(f"{tmp_path}/{output}").count()
        == run_sql(statement, awkward_dir).num_rows
    )


@pytest.mark.parametrize(
    ("command", "output", "view", "statement"),
    [
        ("merge-staff", "", revisions.current_staff_returns, "staff_revisions_upsert"),
        ("merge-load", "load", revisions.load_by_source, "load_resubmission_merge"),
        ("refresh-panel", "", revisions.current_panel, "panel_incremental_refresh"),
    ],
)
def test_command_updates_stored_table(
    spark, run, awkward_dir, tmp_path, command, output, view, statement
):
    run(command)
    assert_same_rows(
        view(StoredTable(spark, f"{tmp_path}/{output}")),
        run_sql(statement, awkward_dir),
    )


def test_stream_processes_available_data_and_stops(spark, run, awkward_dir, tmp_path):
    run("stream", "decision-counts", "--inbox", f"{awkward_dir}/regulator_outcomes.*")
    assert_same_rows(
        StoredTable(spark, f"{tmp_path}/table").read(),
        run_sql("decision_counts", awkward_dir),
    )


def test_invalid_source_is_reported_without_traceback(run, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            "publish-tables",
            "--source",
            f"success_cohorts.domestic={awkward_dir}/providers.parquet",
        )
    assert "lacks required columns: code_year, success_rate" in capsys.readouterr().err


def test_backfill_rejects_zero_years_per_pass(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("backfill", "--years-per-pass", "0")
    assert "at least 1" in capsys.readouterr().err


def test_query_accepts_source_overrides_and_per_source_aliases(spark, tmp_path):
    (tmp_path / "load.csv").write_text(
        "Key,provider_code,ref_year,Course_level,citizenship,primary_BFOE,Size\nk,1,2015.0,Postgrad by course,,,2\n"
    )
    aliases = [
        "--alias=Key=code_year",
        "--alias=Size=profit",
        "--alias=student_load:Size=eftsl",
    ]
    main(
        [
            "query",
            "postgrad_share",
            f"--source=student_load={tmp_path}/load.csv",
            *aliases,
            f"--output={tmp_path}",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/postgrad_share")) == [
        ("k", 1.0)
    ]


def test_ingests_and_publishes_extracts_in_upstream_format(spark, tmp_path):
    # Synthetic data with the upstream publishers' column headers.
    files = {
        "providers": "provider_code,provider_name,prv,affiliation,affil_status,profit,type,ownership,TEQSA_type\n"
        "7.0,Lakeside College,PRV7,,,for_profit,college,private,for_profit",
        "student_load": "code_year,provider_code,ref_year,Course_level,citizenship,primary_BFOE,EFTSL\n"
        "7-2015,7.0,2015.0,Undergrad,Domestic,06 Health,80",
        "success_overall": "code_year,provider_code,ref_year,provider_name,success_rate\n7-2015,7,2015.0,Lakeside,85",
        "academic_staff": "code_year,provider_code,ref_year,provider_name,tab1_academic_FTE,tab2_academic_FTE,"
        "tab3_senior_FTE,tab3_senior_headcount_mod,tab3_senior_headcount\n7-2015,7,2015,Lakeside,4,3,1,1,<5",
        "sector_averages": "TEQSA_type,ref_year,ssr_all_type_avg,ssr_salaried_type_avg,sessional_prop_type_avg\n"
        "for_profit,2015.0,25,50,0.5",
        "regulator_outcomes": "ProviderID,Date,Title,Text,CourseID,Type,DecisionType\n"
        'PRV7,1/5/2015,Renew 1 May 2015,"With\nconditions",,Decision,Registration',
        "provider_register": "ProviderID,ProviderName,Category\nPRV7,Lakeside College,NA",
        "rates": "code_year,success_rate,attrition_rate\n7-2015,80,20",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    cohort_sources = [
        f"{rate}_cohorts.{cohort}"
        for rate in ("success", "attrition")
        for cohort in ("domestic", "international")
    ]
    source_args = [
        f"--source={name}={tmp_path}/rates.csv"
        for name in [*cohort_sources, "attrition_cohorts.overall"]
    ]
    main(
        [
            "ingest-extracts",
            f"--data={tmp_path}",
            *source_args,
            f"--output={tmp_path}/typed",
        ]
    )
    main(
        ["publish-tables", f"--data={tmp_path}/typed", f"--output={tmp_path}/published"]
    )

    def read_output(folder: str, *columns: str) -> list[tuple]:
        return collect_sorted(
            spark.read.csv(
                f"{tmp_path}/{folder}", header=True, inferSchema=True
            ).select(*columns)
        )

    assert read_output("published/raw", "ref_year", "provider_type", "ssr_all") == [
        (2015, "college", 20)
    ]
    assert read_output("published/imputed", "subsector", "ssr_all", "ssr_salaried") == [
        ("for_profit", 25, 50)
    ]
    assert read_output("published/decisions", "prv", "ref_year", "dec_condition") == [
        ("PRV7", 2015, 1)
    ]
    totals = set(read_output("typed/control_totals", "*"))
    assert {
        ("attrition_all", "attrition_rate", 1, 0, 20),
        ("provider_register", "category", 1, 1, 0),
    } < totals
