"""Daily monitoring of a prediction log: profiles, quality, slices and drift.

Windows are UTC calendar days of ``scored_at`` (rows without one are left
out); ``model_version`` groups as stored, null forming its own group.  The
day boundary is computed on epoch microseconds, so it does not depend on the
session time zone.  Day-over-day comparisons pair each day with the window
that ends exactly where it starts; a missing day gives no comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.metrics import both_present, regression_aggs
from pitchlake.operators.ranks import running_totals

NUMERIC_MONITORED = [
    "release_speed", "spin_rate", "spin_direction", "pfx_x_hnorm", "pfx_z", "release_x_hnorm",
    "release_z", "extension", "vaa", "predicted_run_value", "actual_run_value",
]
CATEGORICAL_MONITORED = ["p_throws", "stand", "pitch_type"]
SLICE_COLUMNS = ["pitch_type"]
DAY_MICROS = 86_400_000_000
CONSECUTIVE = "CONSECUTIVE"
TABLE_COLUMN = ":table"
INPUT_LOG = "INPUT"
ACTUAL, PREDICTED = "actual_run_value", "predicted_run_value"


def day_start(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(DAY_MICROS)))


def shift_days(start: Column, days: int) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(days * DAY_MICROS))


def window_of(start: Column) -> Column:
    return F.struct(start.alias("start"), shift_days(start, 1).alias("end"))


def daily(log: DataFrame, ts: str = "scored_at") -> DataFrame:
    """Rows with a timestamp, tagged with ``window_start`` (UTC midnight)."""
    return log.where(F.col(ts).isNotNull()).withColumn("window_start", day_start(F.col(ts)))


def long_values(log: DataFrame, numeric=NUMERIC_MONITORED, categorical=CATEGORICAL_MONITORED,
                extra: list[str] | None = None) -> DataFrame:
    """One row per (log row, monitored column): numeric or categorical value and a null flag."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("num"),
                 F.lit(None).cast("string").alias("cat"), F.col(c).isNull().alias("is_null"))
        for c in numeric
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("num"),
                 F.col(c).cast("string").alias("cat"), F.col(c).isNull().alias("is_null"))
        for c in categorical
    ]
    keep = ["window_start", "model_version"] + (extra or [])
    return daily(log).select(*keep, F.inline(F.array(*items)))


def table_profile(log: DataFrame) -> DataFrame:
    return (
        daily(log).groupBy("window_start", "model_version").agg(F.count(F.lit(1)).alias("count"))
        .select(window_of(F.col("window_start")).alias("window"), "model_version",
                F.lit(TABLE_COLUMN).alias("column_name"), F.lit(INPUT_LOG).alias("log_type"), "count")
    )


PROFILE_COLUMNS = ["window", "model_version", "column_name", "log_type", "count", "num_nulls",
                   "distinct_count", "mean", "stddev", "min", "max"]


def column_profile(log: DataFrame, numeric=NUMERIC_MONITORED, categorical=CATEGORICAL_MONITORED) -> DataFrame:
    """Count, nulls, distinct values and numeric moments per day, version and column."""
    value = F.when(~F.col("is_null"), F.struct("num", "cat"))
    return (
        long_values(log, numeric, categorical)
        .groupBy("window_start", "model_version", "column_name")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum(F.col("is_null").cast("long")).alias("num_nulls"),
            F.count_distinct(value).alias("distinct_count"),
            F.avg("num").alias("mean"),
            F.stddev_samp("num").alias("stddev"),
            F.min("num").alias("min"),
            F.max("num").alias("max"),
        )
        .select(window_of(F.col("window_start")).alias("window"), "model_version", "column_name",
                F.lit(INPUT_LOG).alias("log_type"), "count", "num_nulls", "distinct_count",
                "mean", "stddev", "min", "max")
    )


def _numeric_values(log: DataFrame, numeric=NUMERIC_MONITORED, extra=None) -> DataFrame:
    return long_values(log, numeric, [], extra).where(F.col("num").isNotNull() & ~F.isnan("num"))


def approx_column_quartiles(log: DataFrame, accuracy: int = 10000, numeric=NUMERIC_MONITORED) -> DataFrame:
    """Approximate 25/50/75% quantiles (actual values, rank error at most n/accuracy)."""
    q = F.percentile_approx("num", [0.25, 0.5, 0.75], accuracy)
    return (
        _numeric_values(log, numeric)
        .groupBy("window_start", "model_version", "column_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(window_of(F.col("window_start")).alias("window"), "model_version", "column_name", "n",
                F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def model_quality(log: DataFrame) -> DataFrame:
    """Regression quality of labelled rows per day and version."""
    return (
        daily(log).where(both_present(ACTUAL, PREDICTED))
        .groupBy("window_start", "model_version")
        .agg(*regression_aggs(ACTUAL, PREDICTED))
        .select(window_of(F.col("window_start")).alias("window"), "model_version",
                "rows", "mse", "rmse", "mae", "r2")
    )


def sliced_metrics(log: DataFrame, slice_column: str = "pitch_type") -> DataFrame:
    """Quality overall and per value of the slice column, in one grouping-sets aggregate.

    ``grouping`` tells the overall row (slice_key null) from a null slice value.
    """
    base = daily(log).where(both_present(ACTUAL, PREDICTED))
    agg = base.groupingSets(
        [["window_start", "model_version"], ["window_start", "model_version", slice_column]],
        "window_start", "model_version", slice_column,
    ).agg(*regression_aggs(ACTUAL, PREDICTED), F.grouping(slice_column).alias("_overall"))
    return agg.select(
        window_of(F.col("window_start")).alias("window"), "model_version",
        F.when(F.col("_overall") == 0, F.lit(slice_column)).alias("slice_key"),
        F.when(F.col("_overall") == 0, F.col(slice_column).cast("string")).alias("slice_value"),
        "rows", "mse", "rmse", "mae", "r2",
    )


def _previous_join(cur: DataFrame, prev: DataFrame, keys: list[str]) -> Column:
    cond = cur["window_start"] == prev["_prev_end"]
    for k in keys:
        cond = cond & cur[k].eqNullSafe(prev[f"_p_{k}"])
    return cond


def summary_drift(profile: DataFrame) -> DataFrame:
    """Change in count, mean and null rate against the previous day's profile row."""
    cur = profile.select(F.col("window.start").alias("window_start"), "model_version", "column_name",
                         "count", "num_nulls", "mean")
    prev = profile.select(
        F.col("window.end").alias("_prev_end"), F.col("model_version").alias("_p_model_version"),
        F.col("column_name").alias("_p_column_name"), F.col("count").alias("p_count"),
        F.col("num_nulls").alias("p_nulls"), F.col("mean").alias("p_mean"),
    )
    joined = cur.join(prev, _previous_join(cur, prev, ["model_version", "column_name"]), "inner")
    return joined.select(
        window_of(F.col("window_start")).alias("window"), "model_version", "column_name",
        F.lit(CONSECUTIVE).alias("drift_type"),
        (F.col("count") - F.col("p_count")).alias("count_delta"),
        (F.col("mean") - F.col("p_mean")).alias("mean_delta"),
        (F.col("num_nulls") / F.col("count") - F.col("p_nulls") / F.col("p_count")).alias("null_rate_delta"),
    )


def _paired_counts(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """Each day's value counts beside the previous day's, on the current day's window."""
    cur = counts.select("window_start", *group, value, F.col("cnt").alias("c_cur"), F.lit(0).cast("long").alias("c_prev"))
    nxt = counts.select(shift_days(F.col("window_start"), 1).alias("window_start"), *group, value,
                        F.lit(0).cast("long").alias("c_cur"), F.col("cnt").alias("c_prev"))
    return cur.unionByName(nxt).groupBy("window_start", *group, value).agg(
        F.sum("c_cur").alias("c_cur"), F.sum("c_prev").alias("c_prev")
    )


def ks_drift(values: DataFrame, group: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic of ``num`` between consecutive days per group.

    Values are counted per day first, so each day pair is evaluated once per
    distinct value, from running totals in value order.
    """
    keys = ["window_start", *group]
    counts = values.groupBy(*keys, "num").agg(F.count(F.lit(1)).alias("cnt"))
    run = running_totals(_paired_counts(counts, group, "num"), keys, "num", ["c_cur", "c_prev"])
    run = run.where((F.col("all_c_cur") > 0) & (F.col("all_c_prev") > 0))
    apart = F.abs(F.col("run_c_cur") / F.col("all_c_cur") - F.col("run_c_prev") / F.col("all_c_prev"))
    return run.groupBy(*keys).agg(F.max(apart).alias("ks_statistic"))


def numeric_drift(log: DataFrame, numeric=NUMERIC_MONITORED) -> DataFrame:
    ks = ks_drift(_numeric_values(log, numeric), ["model_version", "column_name"])
    return ks.select(window_of(F.col("window_start")).alias("window"), "model_version", "column_name",
                     F.lit(CONSECUTIVE).alias("drift_type"), "ks_statistic")


def sliced_numeric_drift(log: DataFrame, slice_column: str = "pitch_type", numeric=NUMERIC_MONITORED) -> DataFrame:
    """KS drift overall and per slice value; each value row is counted once per slice."""
    vals = _numeric_values(log, numeric, extra=[slice_column])
    slices = F.array(
        F.struct(F.lit(None).cast("string").alias("slice_key"), F.lit(None).cast("string").alias("slice_value")),
        F.struct(F.lit(slice_column).alias("slice_key"), F.col(slice_column).cast("string").alias("slice_value")),
    )
    sliced = vals.select("window_start", "model_version", "column_name", "num", F.inline(slices))
    ks = ks_drift(sliced, ["model_version", "slice_key", "slice_value", "column_name"])
    return ks.select(window_of(F.col("window_start")).alias("window"), "model_version", "slice_key", "slice_value",
                     "column_name", F.lit(CONSECUTIVE).alias("drift_type"), "ks_statistic")


def categorical_drift(log: DataFrame, categorical=CATEGORICAL_MONITORED) -> DataFrame:
    """Total variation distance of category shares between consecutive days; null is a category."""
    vals = long_values(log, [], categorical)
    counts = vals.groupBy("window_start", "model_version", "column_name", "cat").agg(F.count(F.lit(1)).alias("cnt"))
    paired = _paired_counts(counts, ["model_version", "column_name"], "cat")
    part = Window.partitionBy("window_start", "model_version", "column_name")
    shares = paired.select(
        "window_start", "model_version", "column_name", "c_cur", "c_prev",
        F.sum("c_cur").over(part).alias("n_cur"), F.sum("c_prev").over(part).alias("n_prev"),
    ).where((F.col("n_cur") > 0) & (F.col("n_prev") > 0))
    tv = shares.groupBy("window_start", "model_version", "column_name").agg(
        (F.lit(0.5) * F.sum(F.abs(F.col("c_cur") / F.col("n_cur") - F.col("c_prev") / F.col("n_prev")))).alias("tv_distance")
    )
    return tv.select(window_of(F.col("window_start")).alias("window"), "model_version", "column_name",
                     F.lit(CONSECUTIVE).alias("drift_type"), "tv_distance")


def monitor_report(table_rows: DataFrame) -> DataFrame:
    """Whole-table row counts per day and version beside the change from the previous day."""
    cur = table_rows.select(F.col("window.start").alias("window_start"), "model_version",
                            F.col("count").alias("row_count"))
    prev = table_rows.select(F.col("window.end").alias("_prev_end"),
                             F.col("model_version").alias("_p_model_version"), F.col("count").alias("p_count"))
    joined = cur.join(prev, _previous_join(cur, prev, ["model_version"]), "left")
    return joined.select(
        "window_start", "model_version", "row_count", (F.col("row_count") - F.col("p_count")).alias("count_delta")
    ).orderBy("window_start", "model_version")


def model_version_comparison(log: DataFrame) -> DataFrame:
    """Quality of every pair of model versions on the pitches both scored.

    The log is first reduced to the current prediction per pitch and version
    (latest scoring, then the largest prediction), so a pitch contributes at
    most one pair per version pair however often it was rescored.  Only
    labelled pitches count.  Versions pair on the pitch key, with the smaller
    version text as ``version_a``.
    """
    from pitchlake.operators.history import current_rows

    keys = ["game_pk", "at_bat_index", "pitch_number"]
    current = current_rows(log.where(F.col("model_version").isNotNull())).where(both_present(ACTUAL, PREDICTED))
    a = current.select(*keys, F.col("model_version").alias("version_a"),
                       F.col(PREDICTED).alias("pred_a"), F.col(ACTUAL).alias("actual"))
    b = current.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("model_version").alias("version_b"),
                       F.col(PREDICTED).alias("pred_b"))
    cond = F.col("version_a") < F.col("version_b")
    for k in keys:
        cond = cond & a[k].eqNullSafe(b[f"_b_{k}"])
    pairs = a.join(b, cond, "inner")
    ea, eb = F.col("pred_a") - F.col("actual"), F.col("pred_b") - F.col("actual")
    return pairs.groupBy("version_a", "version_b").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.sqrt(F.avg(ea * ea)).alias("rmse_a"), F.sqrt(F.avg(eb * eb)).alias("rmse_b"),
        F.avg(F.abs(ea)).alias("mae_a"), F.avg(F.abs(eb)).alias("mae_b"),
        F.avg(F.col("pred_b") - F.col("pred_a")).alias("mean_prediction_shift"),
    )
