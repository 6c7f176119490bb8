"""Deleting along the graph of references."""

import os

from builders import assignment, course, enrollment, grade, make_tables, post, submission, user

from courselake.operators.rules import rule_foreign_keys
from courselake.plans import deletion, store
from courselake.sources.raw import RAW_TABLES, Tables


def after(t, root):
    written = store.current_versions(t.spark, root)
    return t.with_tables(**{n: store.read_table(t.spark, root, n) for n in RAW_TABLES if n in written})


def test_blocked_rows_stay_and_the_others_take_theirs_along(spark, scratch):
    t = make_tables(
        spark, users=[user(1), user(2, status="banned "), user(3, status="Banned")], courses=[course(1, instructor=1, status="Archived")],
        assignments=[assignment(11, 1), assignment(12, 1)], enrollments=[enrollment(1, 3, 1)],
        submissions=[submission(101, 11, 1, "Rejected", answers=[{"answer_id": 1, "question_id": None}])], grades=[grade(1, 101, "1.00")] * 2,
        forum_posts=[post(1, 1), post(2, 1, parent=1), post(3, 2), post(4, 3, parent=3, course_id=2)])
    root = os.path.join(scratch, "gone")
    assert {(r.entity, r.row_id, r.outcome, r.removed) for r in deletion.delete_cascade(t, root=root).collect()} == {
        ("users", 2, "deleted", 1), ("users", 3, "blocked", 0), ("assignments", 11, "blocked", 0), ("assignments", 12, "deleted", 1),
        ("submissions", 101, "deleted", 3), ("forum_threads", 1, "deleted", 3), ("forum_threads", 2, "blocked", 0)}
    assert {(r.row_id, *r.blocked_by) for r in store.read_table(spark, root, "blocked_requests").collect()} == {
        (3, "enrollments"), (11, "submissions"), (2, "forum_posts")}
    left = after(t, root)
    assert [left.raw(n).count() for n in ("users", "assignments", "submissions", "grades", "forum_posts")] == [2, 1, 0, 0, 2]
    assert deletion.delete_cascade(make_tables(spark)).count() == 0


def test_no_reference_breaks_in_stored_tables(spark, data_root, scratch):
    t, root = Tables(spark, os.path.join(data_root, "sf0.001")), os.path.join(scratch, "gone")
    assert deletion.delete_cascade(t, root=root).where("outcome = 'deleted'").count() > 0
    assert rule_foreign_keys(after(t, root)).join(rule_foreign_keys(t), ["rule_id", "row_id"], "left_anti").count() == 0
