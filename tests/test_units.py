"""Unit tests of the column functions and metrics on hand-written rows (made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aloft.functions import calendar, labels, parsing, text
from aloft.operators import hinge_svm
from aloft.operators import metrics as M
from aloft.operators.vectors import fit_moments, standardize_columns


def test_parsing_rules(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("0530",), (" 5",), ("12.0",), ("NA",), ("",), (None,),
                                ("NaN",), ("1e3",), ("99999999999",)], "t string")
    rows = df.select(parsing.parse_int(F.col("t")).alias("i"), parsing.parse_double(F.col("t")).alias("d")).collect()
    assert [r.i for r in rows] == [12, -3, 530, None, None, None, None, None, None, None, None]
    assert [r.d for r in rows] == [12.0, -3.0, 530.0, None, 12.0, None, None, None, None, None, 99999999999.0]


def test_short_dates(spark):
    df = spark.createDataFrame([("1/5/07",), ("01/05/07",), ("2007-01-05",), ("2/30/07",), ("1/5/2007",)], "t string")
    got = [r.d for r in df.select(parsing.parse_short_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2007, 1, 5), dt.date(2007, 1, 5), None, None, None]


def test_calendar_date_rejects_impossible_days(spark):
    df = spark.createDataFrame([(2007, 2, 30), (2008, 2, 29), (2007, 1, 0)], "y int, m int, d int")
    got = [r.d for r in df.select(parsing.calendar_date(F.col("y"), F.col("m"), F.col("d")).alias("d")).collect()]
    assert got == [None, dt.date(2008, 2, 29), None]


@pytest.mark.parametrize("hhmm,hour", [(5, 0), (930, 9), (2400, 24), (2359, 23), (530, 5), (12345, 12), (-930, -9),
                                       (-5, 0), (-12345, -1)])
def test_hour_of(spark, hhmm, hour):
    assert spark.range(1).select(calendar.hour_of(F.lit(hhmm)).alias("h")).first().h == hour


@pytest.mark.parametrize("day,dist", [("2007-01-01", 0), ("2007-01-05", 4), ("2007-07-03", 1), ("2007-12-31", 1),
                                      ("2008-02-29", 11), ("2008-12-31", 6), ("1995-01-01", 3000)])
def test_days_from_holiday(spark, day, dist):
    got = spark.range(1).select(calendar.days_from_holiday(F.lit(dt.date.fromisoformat(day))).alias("x")).first().x
    assert got == dist


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2007, 1, 5),), (dt.date(2008, 12, 31),)], "d date")
    rows = df.select(calendar.date_key(F.col("d")).alias("k")).select(
        "k", parsing.parse_short_date(F.col("k")).alias("back")).collect()
    assert [r.k for r in rows] == ["1/5/07", "12/31/08"]
    assert [r.back for r in rows] == [dt.date(2007, 1, 5), dt.date(2008, 12, 31)]


def test_label_threshold(spark):
    df = spark.createDataFrame([(14.0,), (15.0,), (-3.0,), (120.0,), (None,)], "x double")
    assert [r.l for r in df.select(labels.delay_label(F.col("x")).alias("l")).collect()] == [0.0, 1.0, 0.0, 1.0, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(14.0,), (-3.0,), (0.5,), (1234567.25,)], "x double")
    assert [r.t for r in df.select(text.decimal_text(F.col("x")).alias("t")).collect()] == [
        "14.0", "-3.0", "0.5", "1234567.25"]


@pytest.mark.parametrize("counts,expected", [
    ((3, 4, 1, 2), (0.75, 0.6, 0.666667, 0.7)),
    ((0, 8, 0, 2), (None, 0.0, None, 0.8)),
    ((0, 7, 1, 2), (0.0, 0.0, None, 0.7)),
    ((0, 0, 0, 0), (None, None, None, None)),
])
def test_metrics_from_counts(spark, counts, expected):
    df = spark.createDataFrame([counts], "tp long, tn long, fp long, fn long")
    r = M.with_metrics(df).first()
    got = tuple(None if v is None else round(v, 6) for v in (r.precision, r.recall, r.f1, r.accuracy))
    assert got == expected


def test_confusion_counts_empty_input_gives_zeros(spark):
    df = spark.createDataFrame([], "prediction double, label double")
    assert tuple(M.confusion_counts(df).first()) == (0, 0, 0, 0)


def test_metrics_report_text(spark):
    df = spark.createDataFrame([(3, 4, 1, 2)], "tp long, tn long, fp long, fn long")
    rows = {r.metric: r for r in M.metrics_report(M.with_metrics(df)).collect()}
    assert rows["precision"].percent_text == "75.00" and rows["precision"].fraction_text == "0.75"
    assert rows["f1"].percent == 66.67


def test_standardization_uses_training_moments(spark):
    train = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0)], "a double, b double")
    moments = fit_moments(train, ("a", "b"))
    test = spark.createDataFrame([(5.0, 9.0)], "a double, b double")
    r = standardize_columns(test, ("a", "b"), moments).first()
    assert (r.a, r.b) == (3.0, 0.0)


def test_smooth_hinge_sums():
    z = np.concatenate([np.linspace(-60.0, 60.0, 1001), [-1e12, 1e6]])
    assert hinge_svm._smooth_loss(z) == pytest.approx(np.logaddexp(0.0, z).sum(), rel=1e-14)
    assert hinge_svm._smooth_loss(np.array([-1e12, -50.0])) == 0.0  # rows far outside the margin add nothing
