"""Usage analytics over the interaction log: sliding windows and gap sessions.

The log is the largest table and one user can hold a large share of it,
so nothing here partitions by user alone over raw rows:

* sliding windows aggregate per (hour, user) first and expand the hourly
  aggregates into the 24 windows that contain each hour;
* gap sessions compare neighbouring rows inside (user, time bucket)
  partitions and stitch bucket borders through one summary row per
  (user, bucket);
* returning users are told from the set of months of each user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, epoch_seconds, whole_seconds_between
from courselake.sources.raw import as_tables


def sliding_active_users(src, data_dir=None, width_hours: int = 24, step_hours: int = 1) -> DataFrame:
    """Distinct users and actions in windows [start, start + width) starting every ``step`` hours."""
    if step_hours < 1 or width_hours % step_hours:
        raise ValueError("the window width must be a multiple of the step")
    t = as_tables(src, data_dir)
    per = width_hours // step_hours
    logs = t.once("interaction_logs", "log_id", "created_at", "user_id").select(
        # start of the step bucket holding the row (hours counted from the epoch, no zone)
        F.floor(epoch_seconds("created_at") / (3600 * step_hours)).alias("b"),
        "user_id")
    def into_windows(df, *cols):
        # each step bucket lies in the `per` windows starting at b, b-1, ..., b-per+1
        k = F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("k")
        return df.select("b", k, *cols).select((F.col("b") - F.col("k")).alias("w"), *cols)

    actions = (into_windows(logs.groupBy("b").agg(F.count(F.lit(1)).alias("n")), "n")
               .groupBy("w").agg(F.sum("n").alias("actions")))
    users = (into_windows(logs.filter(F.col("user_id").isNotNull()).select("b", "user_id").distinct(), "user_id")
             .groupBy("w").agg(F.countDistinct("user_id").alias("active_users")))
    out = actions.join(users, "w", "left").fillna(0, ["active_users"])
    start = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
             + F.make_dt_interval(F.lit(0), (F.col("w") * step_hours).cast("int")))
    out = out.select(start.alias("window_start"),
                     (start + F.make_dt_interval(F.lit(0), F.lit(width_hours))).alias("window_end"),
                     "active_users", "actions")
    return conform(out, "window_start timestamp_ntz, window_end timestamp_ntz, active_users bigint, actions bigint")


def gap_sessions(src, data_dir=None, gap_minutes: int = 30, bucket: str = "day") -> DataFrame:
    """Per user, sessions split by an inactivity gap of more than ``gap_minutes``.

    Rows are compared with their predecessor inside (user, ``bucket``)
    partitions; the first row of a bucket looks at the last row of the
    user's previous non-empty bucket, taken from one summary row per
    (user, bucket). A session may span buckets: the start of a row's
    session is the latest session start at or before it, carried across
    buckets on the same summary rows.
    """
    t = as_tables(src, data_dir)
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    rows = (t.once("interaction_logs", "log_id", "user_id", "created_at").filter(F.col("user_id").isNotNull())
            .select("user_id", "log_id", "created_at", F.date_trunc(bucket, "created_at").alias("bkt")))
    in_bucket = Window.partitionBy("user_id", "bkt").orderBy("created_at", "log_id")
    rows = rows.withColumn("prev", F.lag("created_at").over(in_bucket))
    buckets = rows.groupBy("user_id", "bkt").agg(F.max("created_at").alias("last_ts"))
    over_buckets = Window.partitionBy("user_id").orderBy("bkt")
    buckets = buckets.withColumn("prev_last", F.lag("last_ts").over(over_buckets))
    rows = (rows.join(buckets.select("user_id", "bkt", "prev_last"), ["user_id", "bkt"])
            .withColumn("prev", F.coalesce("prev", "prev_last"))
            .withColumn("is_start", F.col("prev").isNull() | (F.col("created_at") > F.col("prev") + gap)))
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start_here", F.max(F.when(F.col("is_start"), F.col("created_at"))).over(upto))
    carried = (rows.groupBy("user_id", "bkt").agg(F.max("start_here").alias("last_start"))
               .withColumn("carry", F.max("last_start").over(
                   over_buckets.rowsBetween(Window.unboundedPreceding, -1))))
    rows = (rows.join(carried.select("user_id", "bkt", "carry"), ["user_id", "bkt"])
            .withColumn("session_start", F.coalesce("start_here", "carry")))
    out = (rows.groupBy("user_id", "session_start")
           .agg(F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("actions"))
           .withColumn("length_sec", whole_seconds_between("session_start", "session_end")))
    return conform(out, "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, actions bigint, "
                        "length_sec bigint")


def returning_users(src, data_dir=None) -> DataFrame:
    """Of the users first seen in a month, how many come back in each later month up to the log's last.

    Months are numbered through, so a user's months are a small set, whatever the number of log rows.
    """
    t = as_tables(src, data_dir)
    months = t.logs_all.select("user_id", (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month"))
    last = months.agg(F.max("month")).scalar()
    seen = months.filter("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set("month").alias("months"))
    active = (seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later")).agg(F.count(F.lit(1)).alias("n")))
    cohorts = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("months_later", "n"))).alias("active"))
    out = (cohorts.withColumn("last", last)
           .withColumn("months_later", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("cohort"))))
           .select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"), "months_later",
                   F.element_at("active", F.lit(0)).alias("users"),
                   F.coalesce(F.try_element_at("active", F.col("months_later")), F.lit(0)).alias("active")))
    return conform(out.withColumn("share", F.col("active") / F.col("users")),
                   "cohort_month date, months_later int, users bigint, active bigint, share double")
