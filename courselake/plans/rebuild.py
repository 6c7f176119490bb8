"""Nightly rebuild: load, validate, auto-grade, issue certificates, write every report.

Each step writes into its own folder under the run folder and is marked
done by Spark's ``_SUCCESS`` file (or the snapshot pointer for publishing
steps). Running again with the same folder skips finished steps, so a
failed night resumes at the step that failed. Later steps read what the
earlier ones published: certificates see the auto-graded scores, and the
reports see both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courselake.operators import catalog, forum, progress, reports, usage
from courselake.plans import entities, jobs, store
from courselake.session import run_concurrently, run_dir
from courselake.sources.raw import RAW_SCHEMAS, Tables

REPORTS = {
    "report_student_performance": reports.report_student_performance,
    "report_course_completion": reports.report_course_completion,
    "report_instructor_activity": reports.report_instructor_activity,
    "report_assignment_submission": reports.report_assignment_submission,
    "report_usage_daily": reports.report_usage_daily,
    "report_usage_sessions": reports.report_usage_sessions,
    "report_recommendation_effect": reports.report_recommendation_effect,
    "report_recommended_titles": reports.report_recommended_titles,
    "completion_by_title": reports.completion_by_title,
    "ontime_by_assignment_title": reports.ontime_by_assignment_title,
    "course_catalog": catalog.course_catalog,
    "student_dashboard": progress.student_dashboard,
    "forum_threads": forum.forum_threads,
    "gap_sessions": usage.gap_sessions,
}


def _done(spark: SparkSession, path: str) -> bool:
    return store.exists(spark, os.path.join(path, "_SUCCESS"))


def full_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 as_of: str = jobs.DEFAULT_AS_OF, fail_at: str | None = None) -> DataFrame:
    """Run (or resume) the nightly steps; returns (step, status, rows) per step.

    status is 'ran' or 'skipped' (already finished in ``out_dir``).
    ``fail_at`` names a step to fail on purpose, to exercise resuming.
    Loading, validation and the grading chain (auto-grade, certificates) do
    not depend on each other and run concurrently. The reports follow the
    first and the last: they read the loaded log, which has no repeated rows.
    """
    out_dir = out_dir or run_dir(spark, "rebuild")
    status: dict[str, str] = {}

    def step(name: str, path: str, action) -> None:
        if _done(spark, path):
            status[name] = "skipped"
            return
        if fail_at == name:
            raise RuntimeError(f"step {name} stopped on request")
        action()
        status[name] = "ran"

    ent = os.path.join(out_dir, "entities")
    val = os.path.join(out_dir, "validation")
    snap = os.path.join(out_dir, "published")
    marks = os.path.join(out_dir, "marks")
    rep = os.path.join(out_dir, "reports")
    raw = Tables(spark, data_dir)

    def current() -> Tables:
        versions = store.current_versions(spark, snap)
        return raw.with_tables(**{name: store.read_table(spark, snap, name) for name in versions})

    def publish_and_mark(fn, mark):
        fn()
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(mark)

    def load():
        # Marked only once all entities are written: they are written side by side, in any order.
        loaded = os.path.join(marks, "load_entities")
        step("load_entities", loaded,
             lambda: publish_and_mark(lambda: entities.load_entities(spark, data_dir, ent).collect(), loaded))

    def validate():
        step("validate_entities", os.path.join(val, "summary"),
             lambda: entities.validate_entities(spark, data_dir, val).collect())

    def grading_chain():
        graded = os.path.join(marks, "autograde")
        step("autograde_quizzes", graded,
             lambda: publish_and_mark(lambda: jobs.publish_autograde(current(), root=snap, as_of=as_of), graded))
        certified = os.path.join(marks, "certificates")
        step("issue_certificates", certified,
             lambda: publish_and_mark(lambda: jobs.publish_certificates(current(), root=snap, as_of=as_of),
                                      certified))

    def load_grade_report():
        run_concurrently([load, grading_chain])
        state = current().with_clean("interaction_logs", spark.read.schema(RAW_SCHEMAS["interaction_logs"]).parquet(
            os.path.join(ent, "interaction_logs")))
        run_concurrently([lambda name=name, fn=fn: step(
            name, os.path.join(rep, name),
            lambda: fn(state).write.mode("overwrite").parquet(os.path.join(rep, name)))
            for name, fn in REPORTS.items()])

    run_concurrently([validate, load_grade_report])

    paths = {"load_entities": os.path.join(ent, "users"), "validate_entities": os.path.join(val, "summary"),
             "autograde_quizzes": os.path.join(snap, f"v={store.current_versions(spark, snap)['grades']}",
                                               "grades"),
             "issue_certificates": os.path.join(snap, f"v={store.current_versions(spark, snap)['certificates']}",
                                                "certificates")}
    paths.update({name: os.path.join(rep, name) for name in REPORTS})
    order = ["load_entities", "validate_entities", "autograde_quizzes", "issue_certificates", *REPORTS]
    counts = run_concurrently([lambda p=paths[n]: spark.read.parquet(p).count() for n in order], workers=8)
    log = [(n, status[n], c) for n, c in zip(order, counts)]
    return spark.createDataFrame(log, "step string, status string, rows bigint")
