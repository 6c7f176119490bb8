"""Command line: run one query or job over a folder of raw exports.

    spark-submit -m courselake query report_course_completion --data /lake/raw --out /lake/reports/completion
    spark-submit -m courselake rebuild --data /lake/raw --out /lake/nightly/2026-07-01
    python -m courselake list

``query`` writes the query's result as Parquet to ``--out``; jobs that write
on their own (load, validate, rebuild, streams) use ``--out`` as their
folder and write their summary next to it.
"""

from __future__ import annotations

import argparse
import sys

from courselake.operators import catalog, certificates, enrollment_insight, forum, insight, progress, recommend, reports, rules, usage
from courselake.plans import applied, consistency, course_changes, deletion, entities, jobs, rebuild
from courselake.session import build_session
from courselake.streaming import enrollment_feed, log_feed, session_feed, submission_feed

# Read-only queries and dry-run jobs: (spark, data_dir) -> DataFrame.
QUERIES = {fn.__name__: fn for fn in (
    catalog.course_catalog, catalog.course_header, catalog.catalog_search, catalog.catalog_categories,
    catalog.popular_courses, catalog.recommended_cards, catalog.courses_brief, catalog.course_outline,
    catalog.top_courses, catalog.instructor_courses, catalog.users_ordered, catalog.users_by_role,
    catalog.admin_overview,
    progress.course_access, progress.course_progress, progress.course_final_grade, progress.passed_courses,
    progress.accessible_materials, progress.student_dashboard, progress.students_with_graded_work,
    progress.enrolled_and_certified, progress.latest_submission, progress.attempt_numbering, progress.gradebook,
    progress.gradable_submissions, progress.pending_by_instructor, progress.student_course_list,
    reports.report_student_performance, reports.report_course_completion, reports.report_instructor_activity,
    reports.report_assignment_submission, reports.report_usage_daily, reports.report_usage_sessions,
    reports.report_recommendation_effect, reports.report_recommended_titles, reports.completion_by_title,
    reports.ontime_by_assignment_title, reports.popular_titles_having, reports.usage_in_range,
    rules.rule_checks, rules.rule_unique, rules.rule_foreign_keys, rules.rule_not_null, rules.rule_course_owner,
    rules.rule_enroll_student, rules.rule_enroll_published, rules.rule_submit_enrolled, rules.submission_policy,
    rules.published_without_module, rules.rule_keep_module, rules.rule_grader_role, rules.rule_score_max,
    rules.rule_answer_option, rules.rule_summary, rules.certificate_codes,
    forum.forum_threads, forum.post_replies, forum.post_thread_depth,
    certificates.certificate_sheet, certificates.recent_certificates,
    usage.sliding_active_users, usage.gap_sessions,
    recommend.recommend_courses, recommend.has_recommendations,
    jobs.enroll_batch, jobs.submit_batch, jobs.grade_batch, jobs.autograde_quizzes, jobs.issue_certificates,
    jobs.drop_failing, jobs.cohort_assignment, jobs.cascade_delete_courses, jobs.post_forum_batch,
    insight.quiz_item_analysis, insight.course_engagement, insight.courses_taken_together,
    insight.catalog_filter_counts, enrollment_insight.first_open_course, enrollment_insight.above_average_enrollment,
    entities.dataset_overview, entities.column_overview,
)}

# Jobs that write into their own folder: (spark, data_dir, out_dir) -> summary DataFrame.
WRITING_JOBS = {
    "load": entities.load_entities,
    "validate": entities.validate_entities,
    "rebuild": rebuild.full_rebuild,
    "ingest-logs": log_feed.log_stream_ingest,
    "daily-usage": log_feed.daily_usage_stream,
    "route-submissions": submission_feed.submission_stream,
    "insert-enrollments": enrollment_feed.enrollment_stream,
    "enroll": applied.enroll_batch,
    "submit": applied.submit_batch,
    "grade": applied.grade_batch,
    "autograde": applied.autograde_quizzes,
    "certify": applied.issue_certificates,
    "drop-failing": applied.drop_failing,
    "assign-cohorts": applied.cohort_assignment,
    "delete-archived": applied.cascade_delete_courses,
    "post-forum": applied.post_forum_batch,
    "recommend": applied.recommend_courses,
    "publish-courses": course_changes.publish_courses,
    "delete-modules": course_changes.delete_modules,
    "delete-modules-together": course_changes.delete_modules_together,
    "expand-materials": course_changes.materials_expand,
    "clean-copy": consistency.consistent_snapshot,
    "add-checked": consistency.apply_rules,
    "delete-obsolete": deletion.delete_cascade,
    "sessions": session_feed.session_stream,
    "insert-missing-submissions": course_changes.insert_missing_submissions,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courselake", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query and job names")
    q = sub.add_parser("query", help="run one query and write its result")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--data", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", required=True, help="output folder (Parquet)")
    for name in WRITING_JOBS:
        j = sub.add_parser(name, help=f"run the {name} job")
        j.add_argument("--data", required=True)
        j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(QUERIES) + sorted(WRITING_JOBS)))
        return 0
    spark = build_session()
    if args.command == "query":
        QUERIES[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        summary = WRITING_JOBS[args.command](spark, args.data, args.out)
        summary.write.mode("overwrite").parquet(args.out.rstrip("/") + "_summary")
    return 0


if __name__ == "__main__":
    sys.exit(main())
