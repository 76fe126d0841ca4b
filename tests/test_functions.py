"""Tests of column functions against their pure-Python equivalents. Malformed text inputs are synthetic."""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, length, size, transform

from campanel.functions import csv_fields, numeric, text
from tests.support import make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def value_column():
    return col("value")


def text_batches(alphabet: str):
    return st.lists(st.text(alphabet, max_size=14), min_size=40, max_size=80)


def evaluate(spark, expression, values, data_type="string") -> list:
    return [
        row[0]
        for row in make_df(spark, f"value {data_type}", *zip(values))
        .select(expression)
        .collect()
    ]


@hypothesis_settings
@given(text_batches("ab$\\🎓 \t\n\r\x85\xa0 \u3000\u200b"))
def test_stripping_and_tokenization_match_python(spark, values):
    expression = array(
        text.strip(value_column(), ["a"]),
        text.drop_last_tokens(value_column(), 3),
        text.last_token(value_column()),
    )
    expected = [
        [
            value.strip(),
            *(
                [value.rsplit(maxsplit=3)[0], value.split()[-1]]
                if value.split()
                else [None, None]
            ),
        ]
        for value in values
    ]
    assert evaluate(spark, expression, [*values, None]) == [*expected, [None] * 3]


@hypothesis_settings
@given(text_batches('a,,"" \\'))
def test_split_record_parses_valid_csv_and_rejects_malformed_quoting(spark, records):
    raw_fields = evaluate(spark, csv_fields.split_record(value_column()), records)
    unquoted_fields = evaluate(
        spark,
        transform(csv_fields.split_record(value_column()), csv_fields.unquote),
        records,
    )
    for record, fields, values in zip(
        records, raw_fields, unquoted_fields, strict=True
    ):
        assert (fields is not None) == is_well_quoted(record)
        if fields is not None:
            assert ",".join(fields) == record
            assert values == (next(csv.reader([record])) or [""])


def is_well_quoted(record: str) -> bool:
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "bare"},
        "bare": {",": "start", "other": "bare"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
    }
    state = "start"
    for character in record:
        state = transitions.get(state, {}).get(
            character if character in '",' else "other"
        )
    return state in ("start", "bare", "closed")


def test_regex_patterns_handle_very_long_text(spark):
    n = 300_000
    titles = ["x" * n + " " * n + "y", "w " * n + "1 May 2017" + " " * n]
    assert evaluate(
        spark, length(text.drop_last_tokens(value_column(), 3)), titles
    ) == [n, 2 * n - 1]
    assert evaluate(spark, text.last_token(value_column()), titles) == ["y", "2017"]
    assert evaluate(
        spark, text.extract_words_containing(value_column(), ["ay"]), [" ".join(titles)]
    ) == [["May"]]
    assert evaluate(
        spark,
        size(csv_fields.split_record(value_column())),
        ['"a",' * n, '"' + 'a""' * n + '"'],
    ) == [n + 1, 1]


def test_parse_whole_number(spark):
    valid_cases = {
        "2017": 2017,
        "2017.": 2017,
        "2017.00": 2017,
        "007": 7,
        "999999999": 999999999,
    }
    invalid_inputs = [
        "2017.5",
        "2017d",
        "pending",
        "-1",
        "1234567890",
        "٢٠١٧",
        "2017\n",
        "",
        None,
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_inputs)]
    assert (
        evaluate(
            spark,
            text.parse_whole_number(value_column()),
            [*valid_cases, *invalid_inputs],
        )
        == expected
    )


def test_name_key(spark):
    names = ["The  ÉCOLE d'Art 2, Pty. Ltd.", "Theatre the theatre", "The Ltd", None]
    expected = ["école d art 2", "theatre theatre", None, None]
    assert (
        evaluate(spark, text.name_key(value_column(), ["the", "pty", "ltd"]), names)
        == expected
    )


def test_recode(spark):
    mapping = {"one": "1", "two": "2"}
    assert evaluate(
        spark, text.recode(value_column(), mapping), ["two", "Two", None]
    ) == ["2", None, None]
    assert evaluate(
        spark,
        text.recode(value_column(), mapping, otherwise=value_column()),
        ["two", "Two", None],
    ) == ["2", "Two", None]


def test_rounding_scales_first_and_breaks_ties_to_even(spark):
    rounded = evaluate(
        spark,
        numeric.round_half_even("value", 3),
        [0.0625, 0.5015, -0.0001, None],
        "double",
    )
    assert list(map(str, rounded)) == ["0.062", "0.501", "0.0", "None"]


def test_range_check_and_clamp_use_inclusive_bounds(spark):
    values = [0.0, 0.1, 0.9, 1.0, None]
    assert evaluate(
        spark, numeric.null_if_out_of_range(value_column(), 0.1, 0.9), values, "double"
    ) == [None, 0.1, 0.9, None, None]
    assert evaluate(
        spark, numeric.clamp(value_column(), 0.1, 0.9), values, "double"
    ) == [0.1, 0.1, 0.9, 0.9, None]
