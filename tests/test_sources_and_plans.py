"""CSV round trip of the readers, hand-written edge cases, and plan properties."""

import csv
import datetime as dt
import os

import pyarrow.parquet as pq


from aloft.operators.features import flight_features, weather_features
from aloft.operators.filters import hub_flights
from aloft.operators.joins import join_weather
from aloft.plans import cleaning, deliveries, tables
from aloft.sources import read_flight_lines, read_weather_lines, scan_flights, scan_weather
from aloft.sources.layouts import FLIGHT_FIELDS, FLIGHT_LINE_SCHEMA
from tests.sqlcheck import normalized_rows


def _write_csv(rows, path):
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        for r in rows:
            w.writerow(["" if v is None else v for v in r])


def test_flight_csv_round_trip(spark, odd_dir, tmp_path):
    """Lines written as CSV and read back by position give the same typed scan as the Parquet table."""
    table = pq.read_table(os.path.join(odd_dir, "flight_records.parquet"))
    cols = list(FLIGHT_FIELDS) + ["source_file"]
    data = table.select(cols).to_pylist()
    loaded = [r.isoformat(sep=" ") for r in table.column("loaded_at").to_pylist()]
    # Empty text and null both become an empty CSV field, so compare rows with no empty text.
    keep = [i for i, r in enumerate(data) if all(v is None or v != "" for v in r.values())]
    path = tmp_path / "flights.csv"
    _write_csv([[data[i][c] for c in cols] + [loaded[i]] for i in keep], path)
    from_csv = scan_flights(read_flight_lines(spark, str(path), fmt="csv"))
    want = cleaning.flight_csv_scan(spark, odd_dir)
    want_rows = normalized_rows([tuple(x) for x in want.collect()])
    got_rows = normalized_rows([tuple(x) for x in from_csv.collect()])
    headers = sum(1 for i in keep if data[i]["year"] == "Year")
    assert len(got_rows) == len(keep) - headers > 0
    assert set(got_rows) <= set(want_rows)


def _flight_line(year, month, day, dow, dep, delay, origin, distance, cancelled, note="x"):
    values = {f: "0" for f in FLIGHT_FIELDS}
    values.update(year=year, month=month, day_of_month=day, day_of_week=dow, crs_dep_time=dep, dep_delay=delay,
                  origin=origin, distance=distance, cancelled=cancelled, tail_num=note)
    return [values[f] for f in FLIGHT_FIELDS] + ["otp_test.csv", "2009-01-01 00:00:00"]


def test_hand_written_flights_and_weather(spark, tmp_path):
    """Made-up lines: a header first and after row 4, a quoted comma, a cancelled and a non-hub flight."""
    header = list(["Year", "Month", "DayofMonth", "DayOfWeek"]) + ["h"] * (len(FLIGHT_FIELDS) - 4) + ["f", "t"]
    header[5], header[15], header[16], header[18], header[21] = "CRSDepTime", "DepDelay", "Origin", "Distance", "Cancelled"
    rows = [header,
            _flight_line("2007", "1", "1", "1", "5", "14", "ORD", "733", "0", note="N1, with comma"),
            _flight_line("2007", "1", "5", "5", "930", "15", "JFK", "2475", "0"),
            _flight_line("2007", "7", "3", "2", "2400", "-3", "ATL", "606", "0"),
            _flight_line("2007", "12", "31", "1", "1259", "120", "DFW", "802", "0"),
            header,
            _flight_line("2007", "1", "5", "5", "800", "NA", "ORD", "733", "1"),
            _flight_line("2007", "1", "5", "5", "800", "40", "SFO", "337", "0"),
            _flight_line("2008", "2", "29", "5", "1700", "0", "LAX", "337", "0"),
            _flight_line("2008", "12", "31", "3", "2359", "16", "ORD", "733", "0")]
    _write_csv(rows, tmp_path / "flights.csv")
    flights = flight_features(hub_flights(scan_flights(read_flight_lines(spark, str(tmp_path / "flights.csv"), "csv"))))
    got = sorted((r.flight_date, r.dep_hour, r.days_from_holiday, r.dep_delay >= 15) for r in flights.collect())
    assert got == [
        (dt.date(2007, 1, 1), 0.0, 0.0, False), (dt.date(2007, 1, 5), 9.0, 4.0, True),
        (dt.date(2007, 7, 3), 24.0, 1.0, False), (dt.date(2007, 12, 31), 12.0, 1.0, True),
        (dt.date(2008, 2, 29), 17.0, 11.0, False), (dt.date(2008, 12, 31), 23.0, 6.0, True)]

    weather_rows = [["STATION", "NAME", "DATE", "AWND", "PRCP", "SNOW", "TMAX", "TMIN", "CODE", "f", "t"]] + [
        ["S", "N", d, a, p, s, hi, lo, code, "w.csv", "2009-01-01 00:00:00"] for d, a, p, s, hi, lo, code in [
            ("1/1/07", "12.5", "0", "0", "41", "30", "ORD"), ("1/5/07", "9", "0.5", "0", "55", "44", "JFK"),
            ("1/5/07", "10", "0.6", "0", "55", "44", "JFK"), ("12/31/07", "14", "0", "0", "60", "38", "DFW"),
            ("1/5/07", "7", "0", "0", "58", "45", "SFO"), ("2/29/08", "5", "0", "0", "63", "52", "LAX"),
            ("12/31/08", "11", "0.1", "1.5", "25", "9", "ORD")]]
    _write_csv(weather_rows, tmp_path / "weather.csv")
    weather = weather_features(scan_weather(read_weather_lines(spark, str(tmp_path / "weather.csv"), "csv")))
    joined = join_weather(flights, weather).collect()
    assert len(joined) == 6
    assert sum(1 for r in joined if r.origin == "JFK") == 2
    assert not any(r.origin == "ATL" for r in joined)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_weather_join_is_broadcast_and_python_free(spark, small_dir):
    plan = _plan(cleaning.flight_weather_join(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EvalPython" not in plan


def test_hub_filters_reach_the_scan(spark, small_dir):
    plan = _plan(cleaning.flight_features(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [" in scan and "EqualTo(cancelled,0)" in scan and "In(origin" in scan
    # Only the fields the features need are read.
    read_schema = scan.split("ReadSchema: ")[1]
    assert "tail_num" not in read_schema and "arr_time" not in read_schema


def test_daily_summary_joins_aggregates_not_rows(spark, small_dir):
    from aloft.plans import analytics

    plan = _plan(analytics.daily_airport_summary(spark, small_dir))
    join_line = [line for line in plan.splitlines() if "Join" in line][0]
    below = plan.split(join_line)[1]
    assert "HashAggregate" in below


def test_both_labeled_sets_come_from_one_scan(spark, small_dir):
    from aloft.plans import datasets

    plan = _plan(datasets.feature_vector(spark, small_dir))
    assert plan.count("flight_records.parquet") == 1
    assert "BroadcastHashJoin" in plan


def test_rerun_replaces_the_current_feature_table(spark, small_dir, tmp_path):
    def deliver(keep):
        spark.read.parquet(f"{small_dir}/flight_records.parquet").where(keep).write.mode("overwrite").parquet(
            f"{tables_dir}/flight_records.parquet")

    tables_dir = str(tmp_path)
    spark.read.parquet(f"{small_dir}/weather_daily.parquet").write.parquet(f"{tables_dir}/weather_daily.parquet")
    deliver("true")
    assert tables.current_feature_table_path(spark, tables_dir) is None
    first = tables.flight_feature_table_write(spark, tables_dir)
    rows = first.count()
    deliver("year <> '2008'")
    tables.write_feature_table(spark, tables_dir)  # a run that stopped before its table was published
    current = tables.read_feature_table(spark, tables.current_feature_table_path(spark, tables_dir))
    assert current.count() == rows
    tables.flight_feature_table_write(spark, tables_dir)
    current = tables.read_feature_table(spark, tables.current_feature_table_path(spark, tables_dir))
    assert {r.split for r in current.select("split").distinct().collect()} == {"train"}
    assert first.count() == rows


def test_distinct_lines_compare_unreported_fields_as_one_exact_text(spark):
    # Made-up neighbouring fields that would be equal if they were just put together.
    pairs = [(None, "-"), ("-", None), (None, None), ("", ""), ("", None), ("1:a", ""), ("", "1:a"), ("a", "b"), ("ab", ""), ("A", "b")]
    rows = [{"year": "2007", "dep_time": a, "arr_time": b} for a, b in pairs for _ in range(2)]
    lines = spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_LINE_SCHEMA.names) for r in rows], FLIGHT_LINE_SCHEMA)
    found = deliveries.distinct_lines(lines)
    assert [r.copies for r in found.collect()] == [2] * len(pairs)
    shuffled = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in x]
    assert shuffled and not any("tail_num" in x for x in shuffled)
