"""Tests with hand-calculated results, to catch logic errors shared by the code and its SQL. All data is synthetic."""

from datetime import datetime
from math import inf

import pytest

from campanel.functions.numeric import total
from campanel.plans.load import compute_field_mix
from campanel.queries.catalog import QUERIES
from tests.awkward_extracts import NAN, write_extracts
from tests.support import make_df, collect_sorted

HEALTH = "06 Health"
EDUCATION = "07 Education"
ARTS = "10 Creative Arts"
FLAGS = (
    "dec_rejected",
    "dec_condition",
    "dec_staff_ratio",
    "dec_sessional",
    "dec_attrition",
    "dec_progress",
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, *columns: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_extracts(tmp_path, tables) if tables else str(tmp_path)
        return collect_sorted(QUERIES[name](spark, data_dir).select(*(columns or "*")))

    return run_query


def provider(code, prv="P1", name="A", subsector=None):
    return (code, name, prv, None, None, None, None, None, subsector)


def make_success_row(code, year, rate=80.0):
    return (f"{code}-{year}", code, year, "A", rate)


def make_load_row(key, eftsl, level=None, citizenship=None, field=None):
    return (
        1,
        key,
        None,
        None,
        None,
        level,
        citizenship,
        field,
        eftsl,
        datetime(2016, 1, 1),
    )


def make_staff_row(key, all_fte, salaried_fte, senior_fte=None):
    return (key, 1, 2015, "A", all_fte, salaried_fte, senior_fte, None, None)


def outcome(
    outcome_id,
    description="Renew",
    text="",
    prv="P1",
    year="2015",
    course=None,
    kind="Registration",
):
    return (
        outcome_id,
        prv,
        None,
        f"{description} 1 May {year}",
        text,
        course,
        "Decision",
        kind,
    )


def test_rates_start_in_2013_and_duplicate_join_keys_fan_out(run):
    overall = [
        make_success_row(1, 2012),
        make_success_row(1, 2013),
        (None, 2, 2014, "B", NAN),
    ]
    cohorts = [
        ("1-2013", "domestic", 1.0),
        ("1-2013", "domestic", 2.0),
        (None, "domestic", 3.0),
        ("x", "overall", 4.0),
    ]
    attrition = [
        ("1-2013", "overall", 5.0),
        ("1-2013", "international", 6.0),
        ("1-2013", "Domestic", 7.0),
    ]
    assert run(
        "performance_rates",
        success_overall=overall,
        success_cohorts=cohorts,
        attrition_cohorts=attrition,
    ) == [
        ("1-2013", 1, 2013, 80, 1, None, 5, None, 6),
        ("1-2013", 1, 2013, 80, 2, None, 5, None, 6),
        (None, 2, 2014, None, None, None, None, None, None),
    ]


def test_staffing_requires_load_and_avoids_division_by_zero(run):
    staff_rows = [
        make_staff_row("a", 8.0, 10.0, 2.0),
        make_staff_row("b", 0.0, 0.0, 0.0),
        make_staff_row("c", 4.0, NAN),
        make_staff_row("no load", 1.0, 1.0),
    ]
    load_rows = [
        make_load_row("a", 30.0),
        make_load_row("a", 30.0),
        make_load_row("a", -20.0),
        make_load_row("b", 5.0),
        make_load_row("c", None),
    ]
    assert run(
        "staffing_features", academic_staff=staff_rows, student_load=load_rows
    ) == [
        ("a", 8, 10, 2, None, -2, -0.25, 0.25, 5),
        ("b", 0, 0, 0, None, 0, None, None, None),
        ("c", 4, None, None, None, None, None, None, 0),
    ]


def test_shares_and_field_mix_count_only_recognized_labels(run):
    load_rows = [
        make_load_row("a", 20.0, " Undergrad\t", "International", HEALTH),
        make_load_row("a", 20.0, "Enabling", "Domestic", EDUCATION),
        make_load_row("a", 10.0, "Undergrad", "international", ARTS),
        make_load_row("a", 60.0, "Postgrad by course", "Domestic ", f"{HEALTH} "),
        make_load_row("other labels", 5.0, "Enabling", "Unknown"),
        make_load_row("no labels", 5.0),
    ]
    assert run("postgrad_share", student_load=load_rows) == [
        ("a", 60 / 90),
        ("other labels", 0),
    ]
    assert run("international_share") == [("a", 0.2), ("other labels", 0)]
    expected_metrics = (50, 0.4, pytest.approx(1.521928), pytest.approx(0.64))
    assert run("field_mix_profile") == [
        ("a", "education", *expected_metrics),
        ("a", "health", *expected_metrics),
    ]


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_large_field_totals_tie_regardless_of_summation_order(spark, n_partitions):
    load_df = spark.range(6_000_000, numPartitions=n_partitions).selectExpr(
        "'k' AS code_year",
        "string(NULL) AS course_level",
        "string(NULL) AS citizenship",
        f"if(id < 3000000, '{HEALTH}', '{EDUCATION}') AS primary_bfoe",
        "(least(id, 5999999 - id) * 7919 % 1000000) / 1e4 AS eftsl",
    )
    expected_sum = 6 * sum(range(1_000_000)) / 10_000
    result_df = compute_field_mix(load_df).select("primary_bfoe", "eftsl_sum")
    assert collect_sorted(result_df) == [
        ("education", expected_sum),
        ("health", expected_sum),
    ]


def test_total_preserves_huge_infinite_and_tiny_values(spark):
    rows = [
        ("huge", 1e300),
        ("huge", 1.5),
        ("infinite", -inf),
        ("infinite", 1.0),
        *[("tiny", 4e-7)] * 10,
    ]
    totals_df = (
        make_df(spark, "key string, x double", *rows).groupBy("key").agg(total("x"))
    )
    assert collect_sorted(totals_df) == [
        ("huge", pytest.approx(1e300)),
        ("infinite", -inf),
        ("tiny", 4e-6),
    ]


def test_each_keyword_sets_only_its_own_flag(run):
    rejection_keywords = [
        "reject",
        "Reject",
        "not",
        "Not",
        "Cancel r",
        "cancel r",
        "Cancel a",
        "cancel a",
    ]
    text_keywords_by_flag = {
        "dec_condition": ["ondition"],
        "dec_staff_ratio": ["staff ratio", "SSR"],
        "dec_sessional": ["essional", "asual"],
        "dec_attrition": ["ttrition"],
        "dec_progress": ["uccess", "rogress"],
    }
    cases = [("dec_rejected", "description", keyword) for keyword in rejection_keywords]
    cases += [
        ("dec_rejected", "course", "reject"),
        ("dec_rejected", "course", "Reject"),
    ]
    cases += [
        ("dec_condition", "description", "ondition"),
        (None, "text", "reject"),
        (None, "description", "SSR"),
    ]
    cases += [
        (flag, "text", keyword)
        for flag, keywords in text_keywords_by_flag.items()
        for keyword in keywords
    ]
    cases += [
        (None, field, near_miss)
        for _, field, keyword in cases
        for near_miss in (keyword[1:], keyword[:-1], keyword.swapcase())
    ]
    outcomes = [
        outcome(outcome_id, **{field: f"<{value}>"})
        for outcome_id, (_, field, value) in enumerate(cases)
    ]
    expected = [
        (outcome_id, *(flag == expected_flag for flag in FLAGS))
        for outcome_id, (expected_flag, _, _) in enumerate(cases)
    ]
    assert (
        run("decision_flags", "outcome_id", *FLAGS, regulator_outcomes=outcomes)
        == expected
    )


def test_decision_filtering_and_counts_with_duplicate_register_rows(run):
    outcomes = [
        outcome(1, "Impose conditions", text=None),
        outcome(
            2, "Impose conditions", text="casual staff", prv=" P1\xa0", year="2015.0"
        ),
        outcome(3, "Reject", prv="P2", kind=" Re-accreditation"),
        outcome(4, "Reject", year="pending", prv=None, kind="Accreditation"),
        outcome(5, text="attrition", prv="P3", kind="Re-registration"),
        outcome(6, "Extension"),
        outcome(7, "Do not extend"),
        outcome(8, kind="registration"),
        (9, "P1", None, None, "conditions", None, "Decision", "Registration"),
        (10, "P1", None, "Reject 1 May 2015", "", None, "Decision ", "Registration"),
    ]
    register = [
        ("P1", "A", None),
        ("P1", "A", None),
        ("P2 ", "B", None),
        ("P2 ", "B", None),
        (None, "C", None),
    ]
    columns = ("outcome_id", "dec_negative", "dec_sessional")
    assert run(
        "decision_flags",
        *columns,
        regulator_outcomes=outcomes,
        provider_register=register,
    ) == [
        *[(1, False, None)] * 2,
        *[(2, True, True)] * 2,
        (3, True, False),
        (4, True, False),
        (5, False, False),
    ]
    assert run("decision_counts") == [
        ("P1", 2015, "Registration", 2, 2, 0, 2, 0, 2, 0, 0),
        ("P2", 2015, "Re-accreditation", 1, 1, 1, 0, 0, 0, 0, 0),
        ("P3", 2015, "Re-registration", 1, 0, 0, 0, 0, 0, 1, 0),
    ]
    assert run("undated_decisions", "outcome_id", "year_text") == [(4, "pending")]


def test_plausibility_bounds_are_inclusive_and_outliers_become_null(run):
    salaried_fte_by_year = {2013: 99_999.0, 2014: 99_999.5, 2015: 1.0, 2016: 0.5}
    tables = {
        "providers": [provider(1, subsector="university"), provider(2, name=None)],
        "success_overall": [
            make_success_row(code, year)
            for code in (1, 2, 3)
            for year in salaried_fte_by_year
        ],
        "academic_staff": [
            make_staff_row(f"1-{year}", 100_000.0, fte)
            for year, fte in salaried_fte_by_year.items()
        ],
        "student_load": [
            make_load_row(f"1-{year}", 1.0 if year % 2 else 0.99)
            for year in salaried_fte_by_year
        ],
        "sector_averages": [("university", 2013, 20.0, 25.0, 0.2)],
    }
    assert run(
        "panel_raw",
        "code_year",
        "sessional_prop",
        "ssr_all",
        "ssr_all_type_avg",
        "affiliation",
        **tables,
    ) == [
        ("1-2013", 0.00001, 0.00001, 20, "NUHEP"),
        ("1-2014", None, None, None, "NUHEP"),
        ("1-2015", 0.99999, 0.00001, None, "NUHEP"),
        ("1-2016", None, None, None, "NUHEP"),
    ]


def test_survivors_match_on_provider_id_and_mixed_decisions_fan_out(run):
    tables = {
        "providers": [provider(1), provider(2), provider(3, "P3"), provider(4, None)],
        "success_overall": [
            make_success_row(1, 2015),
            make_success_row(1, 2017),
            make_success_row(2, 2016),
            make_success_row(3, 2016),
            make_success_row(4, 2017),
        ],
        "regulator_outcomes": [
            outcome(1),
            outcome(2, "Reject"),
            outcome(3, "Reject"),
            outcome(4, year="2016"),
        ],
    }
    expected = [
        ("1-2015", False),
        ("1-2015", True),
        ("1-2017", None),
        ("2-2016", False),
    ]
    assert run("panel_survivors", "code_year", "dec_negative", **tables) == expected
    assert run("panel_with_decision_counts", "code_year", "dec_rejected")[0] == (
        "1-2015",
        2,
    )
    assert [n_rows for _, n_rows in run("panel_row_funnel", "stage_no", "n_rows")] == [
        5,
        5,
        5,
        5,
        5,
        3,
        4,
    ]


def test_funnel_avoids_join_explosion_on_keys_excluded_from_panel(run):
    cohorts = [
        (key, cohort, 1.0)
        for key in ("-", "1-2012")
        for cohort in ("overall", "domestic", "international")
    ]
    tables = {
        "providers": [provider(1)],
        "success_overall": [make_success_row(1, 2012), make_success_row(1, 2017)],
        "success_cohorts": cohorts * 6300,
        "attrition_cohorts": cohorts * 6300,
    }
    assert [
        n_rows for _, n_rows in run("panel_row_funnel", "stage_no", "n_rows", **tables)
    ] == [2, 1, 1, 1, 1, 1, 1]


def test_keyword_matches_in_unintended_words_are_false_positives(run):
    outcomes = [
        outcome(1, "Notification issued", "Health professionals attended"),
        outcome(2, "Changes noted", "air conditioning; the successor"),
        outcome(
            3, "Do not renew", "Professional and sessional staff; conditions on success"
        ),
    ]
    assert run(
        "keyword_false_matches",
        "flag",
        "n_flagged",
        "n_false",
        regulator_outcomes=outcomes,
    ) == [
        ("dec_attrition", 0, 0),
        ("dec_condition", 2, 1),
        ("dec_progress", 2, 1),
        ("dec_rejected", 3, 2),
        ("dec_sessional", 2, 1),
        ("dec_staff_ratio", 0, 0),
    ]
