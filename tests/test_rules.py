"""Each integrity rule catches its illegal row; the summary agrees with the rule queries."""

import os

from courselake.operators import rules
from courselake.plans import entities
from tests.builders import assignment, course, d, enrollment, grade, make_tables, submission, user

QUIZ = [{"question_id": 501, "question_text": "q", "points": d("2.00"),
         "options": [{"option_id": 901, "option_text": "a", "is_correct": True},
                     {"option_id": 902, "option_text": "b", "is_correct": False}]},
        {"question_id": 502, "question_text": "q", "points": d("1.00"),
         "options": [{"option_id": 903, "option_text": "a", "is_correct": True}]}]


def world(spark, **extra):
    base = dict(
        users=[user(1), user(2), user(100, "Instructor"), user(101, "Student"), user(102, "admin ")],
        courses=[course(1), course(2, instructor=101), course(3, status="Draft")],
        modules=[{"module_id": 1, "course_id": 1, "title": "m", "order_index": 1, "materials": []}],
        assignments=[assignment(11, 1, "10.00"), assignment(12, 1, "10.00", atype="Quiz", questions=QUIZ)],
        enrollments=[enrollment(1, 1, 1), enrollment(2, 1, 1, "Dropped"),  # pair twice: unique rule
                     enrollment(3, 100, 1),                               # instructor enrolled
                     enrollment(4, 2, 3)],                                # draft course
        submissions=[submission(101, 11, 1), submission(102, 11, 2),      # student 2 not enrolled in course 1
                     submission(103, 12, 1, answers=[{"answer_id": 1, "question_id": 501, "selected_option_id": 903},
                                                     {"answer_id": 2, "question_id": 502,
                                                      "selected_option_id": None}])],
        grades=[grade(1, 101, "12.00", by=100),  # above max
                grade(2, 101, "5.00", by=2),     # student grader
                grade(3, 103, "3.00", by=102)],  # admin with odd case passes
    )
    base.update(extra)
    return make_tables(spark, **base)


def test_single_rules_catch_their_row(spark):
    t = world(spark)
    assert [r.course_id for r in rules.rule_course_owner(t).collect()] == [2]
    assert [r.enrollment_id for r in rules.rule_enroll_student(t).collect()] == [3]
    assert [r.enrollment_id for r in rules.rule_enroll_published(t).collect()] == [4]
    assert [r.submission_id for r in rules.rule_submit_enrolled(t).collect()] == [102]
    assert [r.grade_id for r in rules.rule_score_max(t).collect()] == [1]
    assert [r.grade_id for r in rules.rule_grader_role(t).collect()] == [2]
    assert [(r.answer_id, r.option_question_id) for r in rules.rule_answer_option(t).collect()] == [(1, 502)]
    assert [r.course_id for r in rules.published_without_module(t).collect()] == [2]
    assert [(r.course_id, r.deleted_modules) for r in rules.rule_keep_module(t).collect()] == [(1, 1)]
    uq = {(r.rule_id, r.row_id, r.group_size) for r in rules.rule_unique(t).collect()}
    assert uq == {("UQ_Enroll", 1, 2), ("UQ_Enroll", 2, 2), ("UQ_Grade", 1, 2), ("UQ_Grade", 2, 2)}


def test_checks_and_nulls_pass(spark):
    t = world(spark, users=[user(1, username="ab "), user(2, email="no-at-sign"), user(3, role="Guest"),
                            user(4, role=None)],
              certificates=[{"certificate_id": 1, "student_id": 1, "course_id": 1, "final_score": d("79.99"),
                             "issued_at": None, "certificate_code": "CERT-00001"}])
    hits = {(r.rule_id, r.row_id) for r in rules.rule_checks(t).collect()}
    assert ("CK_Users_Username_Length", 1) in hits
    assert ("CK_Users_Email", 2) in hits
    assert ("CK_Users_Role", 3) in hits
    assert ("CK_Users_Role", 4) not in hits  # null passes
    assert ("CK_Cert_Pass", 1) in hits


def test_summary_counts_every_rule(spark, sf001):
    summary = {r.rule_id: r.violations for r in rules.rule_summary(spark, sf001).collect()}
    assert len(summary) == 86
    assert summary["rule_submit_enrolled"] == rules.rule_submit_enrolled(spark, sf001).count()
    fk = rules.rule_foreign_keys(spark, sf001)
    for rid, n in [(r.rule_id, r["count"]) for r in fk.groupBy("rule_id").count().collect()]:
        assert summary[rid] == n


def test_validate_writes_violations_and_summary(spark, sf001, scratch):
    out = os.path.join(scratch, "v")
    summary = {r.rule_id: r.violations for r in entities.validate_entities(spark, sf001, out).collect()}
    written = spark.read.parquet(os.path.join(out, "violations"))
    assert written.count() == sum(summary.values())


def test_unique_keys_are_shuffled_before_they_are_counted(spark):
    for rid, _, _, _, duplicates in rules._duplicate_keys(make_tables(spark)):
        plan = duplicates._jdf.queryExecution().executedPlan().toString()
        # The last exchange listed is the first to run.
        assert "HashAggregate" not in plan[plan.rindex("Exchange hashpartitioning"):], rid
