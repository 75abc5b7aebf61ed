import pytest
from pyspark.sql import functions as F

from tideline.functions.parsing import (
    check_rise,
    parse_population,
    parse_rise_text,
    parse_safe_population,
    rise_reason,
)

POPULATIONS = [
    (" 12 ", 12, 12.0),
    ("12.9", 12, 12.9),
    ("+80", 80, 80.0),
    ("-5", -5, -5.0),
    ("1,200", None, None),
    ("about 500", None, None),
    ("", None, None),
    ("1.2e3", None, None),
    ("3000000000", None, 3e9),
    ("٣٤٥", None, None),
    ("12.", None, None),
    (None, None, None),
]


def test_population_parsers(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in POPULATIONS], "p string")
    got = df.select(
        parse_population(F.col("p")).alias("i"), parse_safe_population(F.col("p")).alias("d")
    ).collect()
    assert [(r.i, r.d) for r in got] == [(i, d) for _, i, d in POPULATIONS]


RISES = [
    ("0", 0), ("8848", 8848), ("+10", 10), ("007", 7), ("１０", 10), ("-0", 0),
    (" 5", None), ("30 ", None), ("", None), (None, None), ("abc", None), ("12.5", None),
    ("-1", None), ("8849", None), ("2147483648", None),
]


def test_rise_text(spark):
    df = spark.createDataFrame([(t,) for t, _ in RISES], "t string")
    got = df.select(parse_rise_text(F.col("t")).alias("r"), rise_reason(F.col("t")).alias("why")).collect()
    assert [r.r for r in got] == [v for _, v in RISES]
    assert all((r.why is None) == (v is not None) for r, (_, v) in zip(got, RISES))


def test_rise_parameter():
    assert check_rise(0) == 0 and check_rise(8848) == 8848 and check_rise("30") == 30
    for bad in (-1, 8849, "abc", " 5", "5 ", 2.5, True, None):
        with pytest.raises(ValueError):
            check_rise(bad)


def test_rejected_rises_are_reported(spark, tmp_path):
    from tideline.plans.sweep import report_invalid_rises

    # made-up requests for the test
    scenarios = spark.createDataFrame(
        [(1, "30"), (2, " 5"), (3, None), (4, "9000"), (5, "99999999999")],
        "scenario_id long, rise string",
    )
    assert report_invalid_rises(scenarios, str(tmp_path / "rejected")) == 4
    reasons = {r.scenario_id: r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    assert reasons == {2: "not_an_integer", 3: "missing", 4: "out_of_range", 5: "too_large"}
