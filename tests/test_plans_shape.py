"""Physical plan properties the queries rely on at scale (read from explain output)."""

import contextlib
import io

import pytest

from courselake.operators import catalog, certificates, forum, progress, recommend, reports, rules, usage
from courselake.plans import entities
from courselake.session import measured_broadcasts
from courselake.sources.raw import Tables
from tests.compare import assert_same

READ_QUERIES = [
    catalog.course_catalog, catalog.course_header, catalog.catalog_search, catalog.catalog_categories,
    catalog.popular_courses, catalog.recommended_cards, catalog.courses_brief, catalog.course_outline,
    catalog.top_courses, catalog.instructor_courses, catalog.users_ordered, catalog.users_by_role,
    catalog.admin_overview, progress.course_access, progress.course_progress, progress.course_final_grade,
    progress.passed_courses, progress.accessible_materials, progress.student_dashboard,
    progress.students_with_graded_work, progress.enrolled_and_certified, progress.latest_submission,
    progress.attempt_numbering, progress.gradebook, progress.gradable_submissions, progress.pending_by_instructor,
    progress.student_course_list, reports.report_student_performance, reports.report_course_completion,
    reports.report_instructor_activity, reports.report_assignment_submission, reports.report_usage_daily,
    reports.report_usage_sessions, reports.report_recommendation_effect, reports.report_recommended_titles,
    reports.completion_by_title, reports.ontime_by_assignment_title, reports.popular_titles_having,
    reports.usage_in_range, rules.rule_checks, rules.rule_unique, rules.rule_foreign_keys, rules.rule_not_null,
    rules.submission_policy, rules.rule_keep_module, rules.rule_answer_option, rules.rule_summary,
    forum.forum_threads, forum.post_replies, certificates.certificate_sheet, certificates.recent_certificates,
    usage.sliding_active_users, usage.gap_sessions, recommend.recommend_courses, recommend.has_recommendations,
    entities.dataset_overview, entities.column_overview,
]


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("fn", READ_QUERIES, ids=lambda f: f.__name__)
def test_no_pairwise_joins(spark, sf001, fn):
    text = plan_text(fn(spark, sf001), "simple")
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_time_range_reaches_the_scan(spark, sf001):
    text = plan_text(reports.usage_in_range(spark, sf001))
    assert "GreaterThanOrEqual(created_at" in text and "LessThan(created_at" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(reports.report_usage_daily(spark, sf001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("received_at" not in s and "action_type" not in s for s in schemas)


@pytest.mark.parametrize("fn", [catalog.recommended_cards, recommend.recommend_courses], ids=lambda f: f.__name__)
def test_per_student_top_k_is_limited_before_the_shuffle(spark, sf001, fn):
    assert "WindowGroupLimit" in plan_text(fn(spark, sf001))


def test_rows_with_a_missing_reference_are_found_without_sorting_all_references(spark, sf001, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = rules.rule_foreign_keys(spark, sf001)
        assert "SortMergeJoin" not in plan_text(found, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(rules, "FEW_KEYS", 0)
    many = rules.rule_foreign_keys(spark, sf001)
    assert "SortMergeJoin" in plan_text(many, "simple")
    assert found.count() > 0
    assert_same(many, found.columns, found.collect())


def test_file_sizes_do_not_decide_what_is_sent_to_every_task(spark, sf001):
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(n, None) for n in names]
    t = Tables(spark, sf001)

    def joined():
        return t.grades_all.join(t.submissions.select("submission_id"), "submission_id")

    assert "BroadcastHashJoin" in plan_text(joined(), "simple")
    with measured_broadcasts(spark):
        assert "BroadcastHashJoin" not in plan_text(joined(), "simple")
        assert spark.conf.get(names[1]) == before[0]
    assert [spark.conf.get(n, None) for n in names] == before
