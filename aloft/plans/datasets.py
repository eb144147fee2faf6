"""Labeled training/test sets, feature vectors, moments and rule-based evaluation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aloft.config import (
    FEATURE_SETS, FLIGHT_FEATURES, FLIGHT_WEATHER_FEATURES, TEST_YEAR, TRAIN_YEAR, WEATHER_FEATURES,
)
from aloft.functions.labels import delay_label, is_late
from aloft.functions.text import decimal_text
from aloft.operators import metrics as M
from aloft.operators.vectors import feature_array, standardized
from aloft.plans import base
from aloft.plans.base import DATASETS_SQL_CTE, FLIGHT_SCAN_SQL_CTE

_F6 = "month, day_of_month, day_of_week, dep_hour, distance, days_from_holiday"
_W5 = "awnd, prcp, snow, tmax, tmin"


def _sql_metrics(tp="tp", tn="tn", fp="fp", fn="fn") -> str:
    p = f"CAST({tp} AS DOUBLE) / NULLIF({tp} + {fp}, 0)"
    r = f"CAST({tp} AS DOUBLE) / NULLIF({tp} + {fn}, 0)"
    return (f"{p} AS precision, {r} AS recall, 2 * ({p}) * ({r}) / NULLIF(({p}) + ({r}), 0) AS f1, "
            f"CAST({tp} + {tn} AS DOUBLE) / NULLIF({tp} + {tn} + {fp} + {fn}, 0) AS accuracy")


def _sql_counts(pred: str, label: str = "label") -> str:
    return (f"CAST(count_if({pred} = 1 AND {label} = 1) AS BIGINT) AS tp, "
            f"CAST(count_if({pred} = 0 AND {label} = 0) AS BIGINT) AS tn, "
            f"CAST(count_if({pred} = 1 AND {label} = 0) AS BIGINT) AS fp, "
            f"CAST(count_if({pred} = 0 AND {label} = 1) AS BIGINT) AS fn")


def flight_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled flight-only examples: 2007 rows train, 2008 rows test, six features."""
    return base.flight_dataset_rows(spark, tables_dir)


FLIGHT_DATASET_SQL = f"WITH {DATASETS_SQL_CTE} SELECT * FROM flight_dataset"


def flight_weather_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled flight-plus-weather examples: each hub flight joined to its origin's weather that day."""
    return base.flight_weather_dataset_rows(spark, tables_dir)


FLIGHT_WEATHER_DATASET_SQL = f"WITH {DATASETS_SQL_CTE} SELECT * FROM flight_weather_dataset"


def both_datasets(spark: SparkSession, tables_dir: str, feature_sets: tuple[str, ...] | None = None) -> DataFrame:
    """Labeled sets in one table: feature_set, split, origin, flight_date, label, features array.

    Both sets come from one scan of the flight lines: flights are left-joined
    to the weather rows of their airport-day, each weather row numbered
    within its day.  A joined row belongs to the flight-only set when it is
    the day's first weather row or the flight found no weather (so every
    flight line counts once), and to the flight-plus-weather set when it
    found weather (once per weather row, as the inner join gives).
    """
    wanted = tuple(feature_sets or FEATURE_SETS)
    if wanted == ("flight",):
        rows = base.flight_dataset_rows(spark, tables_dir)
        return rows.select(F.lit("flight").alias("feature_set"), "split", "origin", "flight_date", "label",
                           feature_array(FLIGHT_FEATURES).alias("features"))
    flights = base.labeled(base.flight_feature_rows(spark, tables_dir), FLIGHT_FEATURES)
    day = Window.partitionBy("airport_code", "obs_date").orderBy(*WEATHER_FEATURES)
    weather = base.hub_weather_rows(spark, tables_dir).select(
        F.col("airport_code").alias("_w_airport"), F.col("obs_date").alias("_w_date"), *WEATHER_FEATURES,
        F.row_number().over(day).alias("_w_index"))
    cond = (flights["origin"] == weather["_w_airport"]) & (flights["flight_date"] == weather["_w_date"])
    joined = flights.join(weather, cond, "left")
    keys = [F.col("split"), F.col("origin"), F.col("flight_date"), F.col("label")]
    entries = []
    if "flight" in wanted:
        first = F.col("_w_index").isNull() | (F.col("_w_index") == 1)
        entries.append(F.when(first, F.struct(F.lit("flight").alias("feature_set"), *keys,
                                              feature_array(FLIGHT_FEATURES).alias("features"))))
    if "flight_weather" in wanted:
        entries.append(F.when(F.col("_w_index").isNotNull(), F.struct(
            F.lit("flight_weather").alias("feature_set"), *keys,
            feature_array(FLIGHT_WEATHER_FEATURES).alias("features"))))
    tagged = joined.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
    return tagged.select("e.*")


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labeled example's features (without the delay) as one ordered array."""
    return both_datasets(spark, tables_dir).select("feature_set", "split", "label", "features")


FEATURE_VECTOR_SQL = f"""WITH {DATASETS_SQL_CTE}
SELECT 'flight' AS feature_set, split, label, [{_F6}] AS features FROM flight_dataset
UNION ALL
SELECT 'flight_weather', split, label, [{_F6}, {_W5}] FROM flight_weather_dataset"""


def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts, late counts and date range of the training and test periods.

    One conditional aggregation computes both periods in a single pass, so
    both rows are present even when a period has no rows.
    """
    rows = base.flight_feature_rows(spark, tables_dir)
    periods = (("train", TRAIN_YEAR), ("test", TEST_YEAR))
    aggs = []
    for name, year in periods:
        in_period = F.col("year") == year
        aggs += [
            F.count_if(in_period).alias(f"{name}_n"),
            F.count_if(in_period & is_late(F.col("dep_delay"))).alias(f"{name}_late"),
            F.min(F.when(in_period, F.col("flight_date"))).alias(f"{name}_first"),
            F.max(F.when(in_period, F.col("flight_date"))).alias(f"{name}_last"),
        ]
    entries = [F.struct(F.lit(n).alias("split"), F.col(f"{n}_n").alias("n_rows"),
                        F.col(f"{n}_late").alias("n_delayed"), F.col(f"{n}_first").alias("first_date"),
                        F.col(f"{n}_last").alias("last_date")) for n, _ in periods]
    return rows.agg(*aggs).select(F.explode(F.array(*entries)).alias("s")).select("s.*")


TEMPORAL_SPLIT_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE}
SELECT s.split, CAST(count(f.year) AS BIGINT) AS n_rows, CAST(count_if(f.dep_delay >= 15) AS BIGINT) AS n_delayed,
       min(f.flight_date) AS first_date, max(f.flight_date) AS last_date
FROM (VALUES ('train', {TRAIN_YEAR}), ('test', {TEST_YEAR})) s(split, yr)
LEFT JOIN flight_features f ON f.year = s.yr GROUP BY s.split"""

_PREVIEW_ORDER = ("dep_delay",) + FLIGHT_FEATURES


def feature_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training rows, delay first, as comma-separated text in a repeatable order.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its own n
    smallest rows and only those are merged, never a global sort.
    """
    rows = base.flight_feature_rows(spark, tables_dir).where(F.col("year") == TRAIN_YEAR)
    top = rows.select(*_PREVIEW_ORDER).orderBy(*_PREVIEW_ORDER).limit(n)
    line = F.concat_ws(",", *[decimal_text(F.col(c)) for c in _PREVIEW_ORDER])
    return top.select(F.row_number().over(Window.orderBy(*_PREVIEW_ORDER)).alias("rank"), line.alias("line"))


def _sql_decimal_text(c: str) -> str:
    return (f"regexp_replace(regexp_replace(CAST(CAST({c} AS DECIMAL(38,10)) AS VARCHAR), '0+$', ''), "
            f"'\\.$', '.0')")


FEATURE_PREVIEW_SQL = f"""WITH {FLIGHT_SCAN_SQL_CTE},
top AS (
  SELECT dep_delay, {_F6} FROM flight_features WHERE year = {TRAIN_YEAR}
  ORDER BY dep_delay, {_F6} LIMIT 5
)
SELECT CAST(row_number() OVER (ORDER BY dep_delay, {_F6}) AS INTEGER) AS rank,
       concat_ws(',', {", ".join(_sql_decimal_text(c) for c in _PREVIEW_ORDER)}) AS line
FROM top"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late versus on-time examples per feature set and split."""
    data = both_datasets(spark, tables_dir)
    return (data.groupBy("feature_set", "split")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("n_late"),
                 F.count_if(F.col("label") == 0.0).alias("n_on_time"))
            .withColumn("late_share", F.col("n_late") / F.col("n_rows")))


CLASS_BALANCE_SQL = f"""WITH {DATASETS_SQL_CTE},
both_sets AS (
  SELECT 'flight' AS feature_set, split, label FROM flight_dataset
  UNION ALL SELECT 'flight_weather', split, label FROM flight_weather_dataset
)
SELECT feature_set, split, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(label = 1) AS BIGINT) AS n_late,
       CAST(count_if(label = 0) AS BIGINT) AS n_on_time, count_if(label = 1) / count(*) AS late_share
FROM both_sets GROUP BY feature_set, split"""


def _feature_name(i: int):
    """Name of the i-th (0-based) feature of the row's feature set, or null past the set's end."""
    expr = None
    for name, features in FEATURE_SETS.items():
        value = F.lit(features[i]) if i < len(features) else F.lit(None).cast("string")
        expr = F.when(F.col("feature_set") == name, value) if expr is None else expr.when(
            F.col("feature_set") == name, value)
    return expr


def array_moments(rows: DataFrame, by: tuple[str, ...] = (), extra: tuple = ()) -> DataFrame:
    """Per feature set (and ``by``) and feature: n_rows, mean, sample std and ``extra`` stats.

    One aggregation over the feature arrays of both sets computes every
    feature's moments at once; positions past a set's length are dropped.
    """
    width = max(len(f) for f in FEATURE_SETS.values())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i in range(width):
        x = F.try_element_at(F.col("features"), F.lit(i + 1))
        aggs += [F.avg(x).alias(f"_mean_{i}"), F.stddev_samp(x).alias(f"_std_{i}")]
        aggs += [fn(x).alias(f"_x{j}_{i}") for j, fn in enumerate(extra)]
    wide = rows.groupBy("feature_set", *by).agg(*aggs)
    entries = []
    for i in range(width):
        fields = [_feature_name(i).alias("feature"), F.lit(i + 1).alias("position"),
                  F.col(f"_mean_{i}").alias("mean"), F.col(f"_std_{i}").alias("std")]
        fields += [F.col(f"_x{j}_{i}").alias(f"extra_{j}") for j in range(len(extra))]
        entries.append(F.struct(*fields))
    out = wide.select("feature_set", *by, "n_rows", F.explode(F.array(*entries)).alias("m"))
    return out.select("feature_set", *by, "n_rows", "m.*").where(F.col("feature").isNotNull())


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature set and feature: training mean and sample standard deviation (the scaler's parameters)."""
    train = both_datasets(spark, tables_dir).where(F.col("split") == "train")
    return array_moments(train).select("feature_set", "feature", "position", "n_rows", "mean", "std")


def _sql_moments(split_filter: str, extra: bool = False) -> str:
    parts = []
    for name, features in FEATURE_SETS.items():
        src = "flight_dataset" if name == "flight" else "flight_weather_dataset"
        for i, c in enumerate(features):
            stats = f"avg({c}) AS mean, stddev_samp({c}) AS std"
            if extra:
                stats += f", min({c}) AS min, max({c}) AS max"
                parts.append(f"SELECT '{name}' AS feature_set, split, '{c}' AS feature, "
                             f"CAST(count(*) AS BIGINT) AS n_rows, {stats} FROM {src} GROUP BY split")
            else:
                parts.append(f"SELECT '{name}' AS feature_set, '{c}' AS feature, {i + 1} AS position, "
                             f"CAST(count(*) AS BIGINT) AS n_rows, {stats} FROM {src} {split_filter}")
    return " UNION ALL ".join(parts)


FEATURE_MOMENTS_SQL = f"WITH {DATASETS_SQL_CTE} " + _sql_moments("WHERE split = 'train'")


def feature_moments_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature set, split and feature: n_rows, mean, sample std, min and max, to spot drift."""
    table = array_moments(both_datasets(spark, tables_dir), by=("split",), extra=(F.min, F.max))
    return table.select("feature_set", "split", "feature", "n_rows", "mean", "std",
                        F.col("extra_0").alias("min"), F.col("extra_1").alias("max"))


FEATURE_MOMENTS_BY_SPLIT_SQL = f"WITH {DATASETS_SQL_CTE} {_sql_moments('', extra=True)}"


def standardized_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both labeled sets with every feature standardized by its set's training moments.

    The moments are fitted on training rows only (one aggregation, at most
    one mean and std per feature of each set) and applied as constants, so
    test rows never move them.
    """
    rows = both_datasets(spark, tables_dir)
    fitted = {(r["feature_set"], r["position"]): (r["mean"], r["std"])
              for r in array_moments(rows.where(F.col("split") == "train")).collect()}
    scaled = None
    for name, features in FEATURE_SETS.items():
        elems = []
        for i in range(len(features)):
            mean, std = fitted.get((name, i + 1), (None, None))
            elems.append(standardized(F.col("features")[i], mean, std))
        expr = F.array(*elems)
        scaled = F.when(F.col("feature_set") == name, expr) if scaled is None else scaled.when(
            F.col("feature_set") == name, expr)
    return rows.select("feature_set", "split", "origin", "flight_date", "label", scaled.alias("features"))


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example's features centered and scaled with its set's training moments."""
    return standardized_sets(spark, tables_dir).select("feature_set", "split", "label", "features")


def _sql_standardized() -> str:
    parts = []
    for name, features in FEATURE_SETS.items():
        src = "flight_dataset" if name == "flight" else "flight_weather_dataset"
        mom = ", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(features))
        elems = ", ".join(f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE ({c} - m{i}) / s{i} END"
                          for i, c in enumerate(features))
        parts.append(f"SELECT '{name}' AS feature_set, d.split, d.label, [{elems}] AS features "
                     f"FROM {src} d, (SELECT {mom} FROM {src} WHERE split = 'train') mo")
    return " UNION ALL ".join(parts)


STANDARDIZED_FEATURES_SQL = f"WITH {DATASETS_SQL_CTE} {_sql_standardized()}"

# Rows shown of each year's joined rows and of each standardized training set.
JOINED_PREVIEW_ROWS = 50
STANDARDIZED_PREVIEW_ROWS = {"flight": 3, "flight_weather": 5}


def _first_rows(rows: DataFrame, features: tuple[str, ...], n: int, preview: str, values: list) -> DataFrame:
    """The first ``n`` rows by delay, then features (a top-k, not a global sort), as ``preview, rank, values``."""
    order = ("dep_delay", *features)
    top = rows.select(*order).orderBy(*order).limit(n)
    return top.select(F.lit(preview).alias("preview"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      F.array(*[v.cast("double") for v in values]).alias("values"))


def training_set_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First joined rows of each year and first standardized training rows, in a repeatable order, to check by eye."""
    joined = base.joined_rows(spark, tables_dir)
    delay_first = [F.col(c) for c in ("dep_delay", *FLIGHT_WEATHER_FEATURES)]
    previews = [_first_rows(joined.where(F.col("year") == year), FLIGHT_WEATHER_FEATURES, JOINED_PREVIEW_ROWS,
                            f"joined_{year}", delay_first) for year in (TRAIN_YEAR, TEST_YEAR)]
    for name, source in (("flight", base.flight_feature_rows(spark, tables_dir)), ("flight_weather", joined)):
        features = FEATURE_SETS[name]
        train = source.where(F.col("year") == TRAIN_YEAR)
        moments = train.agg(*[m for c in features for m in (
            F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}"))]).first()
        values = [delay_label(F.col("dep_delay"))] + [
            standardized(F.col(c), moments[f"mean_{c}"], moments[f"std_{c}"]) for c in features]
        previews.append(_first_rows(train, features, STANDARDIZED_PREVIEW_ROWS[name], f"standardized_{name}", values))
    return reduce(DataFrame.unionByName, previews)


def _sql_previews() -> str:
    parts = []
    for year in (TRAIN_YEAR, TEST_YEAR):
        parts.append(f"SELECT 'joined_{year}' AS preview, CAST(row_number() OVER (ORDER BY dep_delay, {_F6}, {_W5}) AS INTEGER) "
                     f"AS rank, [dep_delay, {_F6}, {_W5}] AS \"values\" FROM flight_weather WHERE year = {year} "
                     f"QUALIFY rank <= {JOINED_PREVIEW_ROWS}")
    for name, features in FEATURE_SETS.items():
        src = f"(SELECT * FROM {'flight_features' if name == 'flight' else 'flight_weather'} WHERE year = {TRAIN_YEAR})"
        moments = ", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(features))
        values = ", ".join(f"CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 0.0 ELSE ({c} - m{i}) / s{i} END"
                           for i, c in enumerate(features))
        parts.append(f"SELECT 'standardized_{name}', CAST(row_number() OVER (ORDER BY dep_delay, {', '.join(features)}) AS INTEGER) "
                     f"AS rank, [CASE WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END, {values}] "
                     f"FROM {src} d, (SELECT {moments} FROM {src}) mo QUALIFY rank <= {STANDARDIZED_PREVIEW_ROWS[name]}")
    return " UNION ALL ".join(f"({p})" for p in parts)


TRAINING_SET_PREVIEWS_SQL = f"WITH {DATASETS_SQL_CTE} {_sql_previews()}"


def rain_rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined test rows predicted late when precipitation is 1 inch or more (a fixed rule)."""
    test = base.flight_weather_dataset_rows(spark, tables_dir).where(F.col("split") == "test")
    return test.select((F.col("prcp") >= 1.0).cast("double").alias("prediction"), "label")


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of the fixed rain rule on the joined test rows."""
    return M.confusion_counts(rain_rule_scored(spark, tables_dir))


CONFUSION_COUNTS_SQL = f"""WITH {DATASETS_SQL_CTE}
SELECT {_sql_counts("CASE WHEN prcp >= 1 THEN 1 ELSE 0 END")} FROM flight_weather_dataset WHERE split = 'test'"""


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts plus precision, recall, F1 and accuracy of the rain rule."""
    return M.with_metrics(M.confusion_counts(rain_rule_scored(spark, tables_dir)))


CLASSIFICATION_METRICS_SQL = f"""WITH {DATASETS_SQL_CTE},
c AS (SELECT {_sql_counts("CASE WHEN prcp >= 1 THEN 1 ELSE 0 END")} FROM flight_weather_dataset WHERE split = 'test')
SELECT tp, tn, fp, fn, {_sql_metrics()} FROM c"""


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rain rule's four metrics as fractions, percentages and fixed two-decimal text."""
    return M.metrics_report(classification_metrics(spark, tables_dir))


METRICS_REPORT_SQL = f"""WITH {DATASETS_SQL_CTE},
c AS (SELECT {_sql_counts("CASE WHEN prcp >= 1 THEN 1 ELSE 0 END")} FROM flight_weather_dataset WHERE split = 'test'),
m AS (SELECT {_sql_metrics()} FROM c),
u AS (
  SELECT 'precision' AS metric, precision AS fraction FROM m UNION ALL SELECT 'recall', recall FROM m
  UNION ALL SELECT 'f1', f1 FROM m UNION ALL SELECT 'accuracy', accuracy FROM m
)
SELECT metric, fraction, round(fraction * 100, 2) AS percent, printf('%.2f', round(fraction * 100, 2)) AS percent_text,
       printf('%.2f', fraction) AS fraction_text FROM u"""


def majority_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The always-on-time predictor scored on each feature set's test split.

    One conditional aggregation over both sets' test rows counts every set,
    so each set has its row even when its test split is empty.
    """
    test = both_datasets(spark, tables_dir).where(F.col("split") == "test")
    aggs = []
    for i, name in enumerate(FEATURE_SETS):
        in_set = F.col("feature_set") == name
        aggs += [a.alias(f"{c}_{i}") for c, a in zip(M.COUNT_COLUMNS, M.confusion_aggs(
            F.when(in_set, F.lit(0.0)), F.when(in_set, F.col("label"))))]
    wide = test.agg(*aggs)
    entries = [F.struct(F.lit(name).alias("feature_set"), *[F.col(f"{c}_{i}").alias(c) for c in M.COUNT_COLUMNS])
               for i, name in enumerate(FEATURE_SETS)]
    counts = wide.select(F.explode(F.array(*entries)).alias("c")).select("c.*")
    return M.with_metrics(counts)


MAJORITY_BASELINE_METRICS_SQL = f"""WITH {DATASETS_SQL_CTE},
c AS (
  SELECT 'flight' AS feature_set, {_sql_counts("0")} FROM flight_dataset WHERE split = 'test'
  UNION ALL SELECT 'flight_weather', {_sql_counts("0")} FROM flight_weather_dataset WHERE split = 'test'
)
SELECT feature_set, tp, tn, fp, fn, {_sql_metrics()} FROM c"""
