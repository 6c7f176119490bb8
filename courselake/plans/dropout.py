"""How likely students are to drop a course, learned from how earlier enrollments ended."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.exprs import conform, is_value
from courselake.plans import store
from courselake.session import run_dir
from courselake.sources.raw import Tables, as_tables

FEATURES = ["actions", "active_days", "submissions"]


def first_days(t: Tables, days: int = 30) -> DataFrame:
    """``enrollment_id``, ``status`` and what the student did in the first ``days`` days after enrolling.

    The start and end of each period are sorted among the log rows of the same user and day, which
    tells the rows before them; running totals over a user's days tell the rest. So a busy user's
    rows are spread over their days, and no enrollment is joined with log rows.
    """
    enrollments = t.once("enrollments", "enrollment_id", "student_id", "course_id", "enroll_date", "status")
    end = F.col("enroll_date") + F.make_dt_interval(F.lit(days))
    limits = enrollments.select(F.col("student_id").alias("user_id"), "enrollment_id", F.inline(F.array(
        F.struct(F.col("enroll_date").alias("at"), F.lit(-1).alias("sign")), F.struct(end.alias("at"), F.lit(1).alias("sign")))))
    logs = t.once("interaction_logs", "log_id", "user_id", "created_at").filter("user_id IS NOT NULL").select(
        "user_id", F.col("created_at").alias("at"), F.lit(1).alias("action"))
    events = logs.unionByName(limits, allowMissingColumns=True).withColumn("action", F.coalesce("action", F.lit(0))).withColumn("day", F.to_date("at"))
    # Limits come before the actions of the same moment: the start belongs to the period, the end doesn't.
    in_day = Window.partitionBy("user_id", "day").orderBy("at", "action").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_day = events.withColumn("before", F.sum("action").over(in_day)).groupBy("user_id", "day").agg(
        F.sum("action").alias("n"),
        F.collect_list(F.when(F.col("action") == 0, F.struct("enrollment_id", "sign", "before"))).alias("limits"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (per_day.withColumn("actions", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .withColumn("days", F.coalesce(F.sum((F.col("n") > 0).cast("bigint")).over(earlier), F.lit(0)))
              .select("n", "actions", "days", F.inline("limits")))
    some = lambda count: (count > 0).cast("bigint")
    active = F.when(F.col("sign") > 0, F.col("days") + some(F.col("before"))).otherwise(
        some(F.col("n") - F.col("before")) - some(F.col("n")) - F.col("days"))
    use = totals.groupBy("enrollment_id").agg(
        F.sum(F.col("sign") * (F.col("actions") + F.col("before"))).alias("actions"), F.sum(active).alias("active_days"))
    handed_in = (t.submissions.select("assignment_id", "student_id", "submitted_at")
                 .join(t.assignments.select("assignment_id", "course_id"), "assignment_id").join(enrollments, ["student_id", "course_id"])
                 .filter((F.col("submitted_at") >= F.col("enroll_date")) & (F.col("submitted_at") < end))
                 .groupBy("enrollment_id").agg(F.count(F.lit(1)).alias("submissions")))
    return (enrollments.select("enrollment_id", "status").join(use, "enrollment_id").join(handed_in, "enrollment_id", "left")
            .fillna(0, ["submissions"]))


def _inputs() -> list[Column]:
    return [F.lit(1.0), *(F.log1p(F.col(c)) for c in FEATURES)]


def _score(weights) -> Column:
    return sum((F.lit(float(w)) * x for w, x in zip(weights, _inputs())), F.lit(0.0))


def fit_weights(examples: DataFrame, penalty: float = 0.01, small: float = 1e-7) -> np.ndarray | None:
    """Intercept and weights of a logistic regression of ``dropped`` (0 or 1); None unless both values occur.

    ``examples`` holds the features, ``dropped`` and ``n``, how often they occur together. Each Newton step
    is one aggregate of 15 sums; a step that doesn't lower the loss is halved.
    """
    ends = examples.agg(F.min("dropped"), F.max("dropped"), F.sum("n")).first()
    if ends[0] == ends[1]:
        return None
    size, x = len(FEATURES) + 1, _inputs()
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    ridge = penalty * np.array([0.0] + [1.0] * len(FEATURES))

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z, n = _score(w), F.col("n")
        p = 1 / (1 + F.exp(-z))
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - F.col("dropped") * z
        row = np.array(examples.agg(F.sum(n * loss), *(F.sum(n * (p - F.col("dropped")) * v) for v in x),
                                    *(F.sum(n * p * (1 - p) * x[i] * x[j]) for i, j in pairs)).first(), float) / ends[2]
        curve = np.zeros((size, size))
        for (i, j), v in zip(pairs, row[1 + size:]):
            curve[i, j] = curve[j, i] = v
        return row[0] + ridge @ w ** 2, row[1:1 + size] + 2 * ridge * w, curve + 2 * np.diag(ridge)

    w = np.zeros(size)
    loss, slope, curve = sums(w)
    while True:
        step = np.linalg.solve(curve, slope)
        # Newton steps square the error, so nothing is left to gain after a step this small.
        if np.abs(step).max() < small:
            return w - step
        found = sums(w - step)
        while found[0] > loss and np.abs(step).max() >= small:
            step = step / 2
            found = sums(w - step)
        w, (loss, slope, curve) = w - step, found


def dropout_risk(src, data_dir=None, root: str | None = None) -> DataFrame:
    """The chance that each active enrollment will be dropped, from the student's first 30 days.

    Dropped and completed enrollments are the examples; without both kinds the risk is null. ``root``
    receives ``first_days`` and ``dropout_weights``, with which later enrollments can be scored.
    """
    t = as_tables(src, data_dir)
    root = root or run_dir(t.spark, "dropout")
    store.publish(t.spark, root, {"first_days": first_days(t)})
    counts = store.read_table(t.spark, root, "first_days")
    dropped = is_value("status", "Dropped")
    store.publish(t.spark, root, {"dropout_examples": counts.filter(dropped | is_value("status", "Completed")).groupBy(
        *FEATURES, dropped.cast("int").alias("dropped")).agg(F.count(F.lit(1)).alias("n"))})
    weights = fit_weights(store.read_table(t.spark, root, "dropout_examples"))
    rows = [] if weights is None else list(zip(["intercept", *FEATURES], weights.tolist()))
    store.publish(t.spark, root, {"dropout_weights": t.spark.createDataFrame(rows, "feature string, weight double")})
    risk = F.lit(None) if weights is None else 1 / (1 + F.exp(-_score(weights)))
    return conform(counts.filter(is_value("status", "Active")).withColumn("risk", risk),
                   "enrollment_id bigint, actions bigint, active_days bigint, submissions bigint, risk double")
