"""Tests comparing column expressions with pure Python reference implementations."""

import json
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterbook import Period, RunSettings
from meterbook.functions import amounts, names, parsing
from meterbook.functions.text_width import row_width
from meterbook.operators.requests import with_period
from tests.tables import GIB, day

# Each Hypothesis example runs a Spark job, so use few examples with many values in each.
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def batches_of(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=80)


def evaluate_expressions(spark, *expressions, **columns):
    df = spark.createDataFrame(pa.table(columns))
    return [
        tuple(row) if len(row) > 1 else row[0]
        for row in df.select(*expressions).collect()
    ]


@few_examples
@given(batches_of(st.floats(allow_nan=False, allow_infinity=False)))
@example([thousandths / 1000 for thousandths in range(-2005, 9000, 10)])
def test_round_double_matches_python_round(spark, values):
    rounded = evaluate_expressions(spark, amounts.round_double(F.col("x")), x=values)
    assert rounded == [round(value, 2) for value in values]


@few_examples
@given(batches_of(st.integers(-(2**70), 2**70)), st.integers(1, 3_000_000))
@example([GIB // 8, GIB // 8 - 1, -GIB // 8, 0], 1)
@example([3_000_000 * GIB // 8 - 1, 3_000_000 * GIB // 8], 3_000_000)
def test_gib_per_day_rounds_half_up_without_double_rounding(spark, totals, days):
    def expected(total):
        hundredths = int(Fraction(abs(total) * 100, GIB * days) + Fraction(1, 2))
        return Decimal(hundredths if total >= 0 else -hundredths) / 100

    column = pa.array(map(Decimal, totals), pa.decimal128(38, 0))
    assert evaluate_expressions(
        spark, amounts.bytes_to_gib_per_day(F.col("x"), days), x=column
    ) == list(map(expected, totals))


def test_size_extrapolation_is_exact_beyond_bigint_range(spark):
    estimate = amounts.extrapolate_sample_size(
        F.col("chars"), F.col("rows"), F.col("total")
    )
    sizes = evaluate_expressions(
        spark, estimate, chars=[10**9 + 7, None], rows=[999, 0], total=[2**63 - 1, 5]
    )
    assert sizes == [(10**9 + 7) * (2**63 - 1) // 999, None]


def test_credit_arithmetic_preserves_nine_decimal_places(spark):
    credits = Decimal("123456789012.000000001")
    column = pa.array([credits], pa.decimal128(38, 9))
    x = F.col("x")
    results = evaluate_expressions(
        spark, amounts.add_credits(x, x), amounts.multiply_exact(x, 3.52), x=column
    )
    assert results == [(credits * 2, credits * Decimal("3.52"))]


@few_examples
@given(
    batches_of(
        st.lists(
            st.sampled_from(["", "A", "SPM", "INT", "é🧊 "]), min_size=1, max_size=5
        )
    )
)
def test_builds_and_parses_names_by_naming_convention(spark, token_lists):
    warehouse = names.build_warehouse_name("name", "INT")
    derived = evaluate_expressions(
        spark,
        names.customer("name"),
        names.account_type("name"),
        warehouse,
        names.parse_warehouse_database(warehouse),
        names.workload(warehouse),
        names.parse_ratio_key_database("name"),
        name=["_".join(tokens) for tokens in token_lists],
    )
    assert derived == [
        (
            last,
            leading[-1] if leading else None,
            "_".join([*leading, "INT", last]),
            "_".join([*leading, last]),
            "INT",
            "_".join([*leading, last][2:]),
        )
        for *leading, last in token_lists
    ]


def test_ratio_key_capitalises_account_key_segments(spark):
    keys = [
        "live-vor",
        "STAGE-VOR",
        "Live-Tam-2",
        "PreLive-outer Zun",
        "lab-éRÏN",
        "solo",
        "",
    ]
    assert evaluate_expressions(
        spark, names.ratio_key("key", F.lit("db")), key=keys
    ) == [
        "Live_Vor_db",
        "Stage_Vor_db",
        "Live_Tam_db",
        "Prelive_Outer zun_db",
        "Lab_Érïn_db",
        "Solo__db",
        "__db",
    ]


@pytest.mark.parametrize(
    ("run", "start", "end", "days"),
    [
        (RunSettings(day("2024-03-31"), "M"), "2024-02-01", "2024-02-29", 29),
        (RunSettings(day("2024-01-01"), "M", "junk"), "2023-12-01", "2023-12-31", 31),
        (RunSettings(day("2024-01-29"), "W"), "2024-01-22", "2024-01-28", 7),
        (RunSettings(day("2024-02-04"), "W"), "2024-01-22", "2024-01-28", 7),
        (RunSettings(day("2024-02-07"), "W"), "2024-01-29", "2024-02-04", 7),
        (
            RunSettings(day("2024-02-07"), "w", "2024-1-15", "2024-02-14"),
            "2024-01-15",
            "2024-02-14",
            31,
        ),
    ],
)
def test_period_bounds_and_day_count_across_months(run, start, end, days):
    assert (run.period(), run.period().days) == (Period(day(start), day(end)), days)


date_strings = st.none() | st.from_regex(
    r"202[34]-[01]?[0-9]-[0-3]?[0-9][ \n]?", fullmatch=True
)
modes = st.sampled_from(["W", "M", "N", "m", "", None])


@few_examples
@given(
    batches_of(st.tuples(st.dates(date(1900, 1, 1)), modes, date_strings, date_strings))
)
def test_with_period_matches_run_settings_period(spark, requests):
    def expected(request):
        try:
            period = RunSettings(*request).period()
        except ValueError:
            return False, None, None, None
        return True, period.start, period.end, period.days

    schema = "run_date date, period_mode string, date_from string, date_to string"
    resolved_df = with_period(spark.createDataFrame(requests, schema))
    rows = resolved_df.select("valid", "period_start", "period_end", "days").collect()
    assert list(map(tuple, rows)) == list(map(expected, requests))


@pytest.mark.parametrize(
    ("values", "line"),
    [
        ("1, 'ab', cast(null as string)", '1,"ab",'),
        ("null, cast(null as int)", ","),
        ("'undefined', 'undeundefinedfined'", '"","undefined"'),
        (r"""'a"b/', '\u0001\t'""", r'"a\"b/","\u0001\t"'),
        ("'é🧊'", '"é🧊"'),
        ("true, date '2024-01-02', 1.50", 'true,"2024-01-02",1.50'),
        ("timestamp_ntz '2024-01-02 03:04:05.60'", '"2024-01-02 03:04:05.6"'),
        ("2d, 0.1f, array(0.1f, null)", "2.0,0.1,[0.1,null]"),
        (
            "named_struct('a', null), map(1, 'b'), parse_json('[1, {}]')",
            '{"a":null},{"1":"b"},[1,{}]',
        ),
    ],
)
def test_row_width_equals_serialized_line_length(spark, values, line):
    df = spark.sql(f"select {values}")
    assert df.select(row_width(df.schema.fields)).first()[0] == len(line + "\n")


def test_row_width_supports_very_wide_tables(spark):
    df = spark.range(1).selectExpr(*(f"id as `c.{i}`" for i in range(600)))
    assert df.select(row_width(df.schema.fields)).first()[0] == 1200


@few_examples
@given(batches_of(st.lists(st.text(',"\n\r aé', max_size=4), min_size=1, max_size=4)))
def test_csv_parsing_round_trips_quoted_fields(spark, records):
    def quote_field(field):
        return (
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"\n') else field
        )

    fields = F.transform(parsing.split_csv_fields(F.col("line")), parsing.csv_value)
    assert (
        evaluate_expressions(
            spark, fields, line=[",".join(map(quote_field, r)) for r in records]
        )
        == records
    )


_JSON_FRAGMENTS = [
    "{",
    "}",
    "{}",
    '{"a":1}',
    '"a":[1]',
    '"b":"}"',
    ",",
    " ",
    "[",
    "]",
    "null",
    "'a':1",
]


@few_examples
@given(batches_of(st.lists(st.sampled_from(_JSON_FRAGMENTS), max_size=4).map("".join)))
@example(
    [
        '{"a":1}]',
        '{},{"seal":0}]',
        '{"a":1},{}',
        '{"a":01}',
        '{"a":1,}',
        ' {"seal":[]} ',
    ]
)
def test_parse_json_object_matches_strict_parser(spark, texts):
    def expected(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    is_valid_exprs = (
        parsing.parse_json_object(F.col("text"), fields).isNotNull()
        for fields in (None, ["a"])
    )
    assert evaluate_expressions(spark, *is_valid_exprs, text=texts) == [
        (expected(text),) * 2 for text in texts
    ]


def test_timestamp_parsing_ignores_session_daylight_saving(spark):
    timestamps = evaluate_expressions(
        spark, parsing.parse_strict_timestamp(F.col("t")), t=["2024-03-10 02:30:00"]
    )
    assert timestamps == [datetime(2024, 3, 10, 2, 30)]
