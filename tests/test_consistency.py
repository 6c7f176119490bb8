"""Removing rows until no rule is broken, and adding only rows that break none."""

import os

from builders import assignment, course, enrollment, grade, log, make_tables, post, submission, user

from courselake.operators import rules
from courselake.plans import consistency, store
from courselake.sources.raw import RAW_TABLES, Tables


def module(mid, cid, order=1):
    return {"module_id": mid, "course_id": cid, "title": "m", "order_index": order, "materials": []}


def world(spark, **changes):
    tables = dict(
        users=[user(1), user(2), user(3, "Guest"), user(4, username="USER1 "), user(100, "Instructor"), user(101, "Instructor", email="none")],
        categories=[(1, "Art", None)],
        courses=[course(1), course(2, instructor=101), course(3, status="Draft")],
        modules=[module(1, 1), module(2, 2)],
        assignments=[assignment(11, 1), assignment(12, 2)],
        enrollments=[enrollment(1, 1, 1), enrollment(1, 1, 1), enrollment(2, 1, 2), enrollment(3, 3, 1), enrollment(4, 2, 1, "Dropped")],
        submissions=[submission(101, 11, 1), submission(102, 12, 1), submission(103, 11, 2), submission(104, 11, 1)],
        grades=[grade(1, 101, "9.00", by=100), grade(2, 102, "9.00", by=100), grade(3, 103, "9.00"), grade(4, 101, "8.00")],
        forum_posts=[post(1, 1, uid=3), post(2, 1, parent=1), post(3, 1, parent=2), post(4, 2)],
        interaction_logs=[log(1, 3, "2026-01-01 00:00:00"), log(1, 3, "2026-01-01 00:00:00"), log(2, None, "2026-01-01 00:00:00")])
    return make_tables(spark, **tables | changes)


def test_rows_go_round_by_round(spark, scratch):
    root = os.path.join(scratch, "clean")
    removed = consistency.consistent_snapshot(world(spark), root=root).collect()
    assert {(r.table_name, r.row_id, r.round) for r in removed} == {
        # user 3 has an unknown role, user 101 a bad address, user 4 the username of user 1
        ("users", 3, 1), ("users", 4, 1), ("users", 101, 1), ("enrollments", 3, 1), ("submissions", 103, 1), ("submissions", 104, 1),
        ("grades", 4, 1),
        ("courses", 2, 2), ("forum_posts", 1, 2), ("interaction_logs", 1, 2), ("grades", 3, 2),
        ("modules", 2, 3), ("assignments", 12, 3), ("enrollments", 2, 3), ("forum_posts", 2, 3),
        ("submissions", 102, 4), ("forum_posts", 3, 4),
        ("grades", 2, 5)}
    assert len(removed) == len({(r.table_name, r.row_id) for r in removed})
    why = {r.grade_id: (r.round, r.broken_rules) for r in store.read_table(spark, root, "quarantine_grades").collect()}
    assert why == {2: (5, ["grades.submission_id"]), 3: (2, ["grades.submission_id"]), 4: (1, ["UQ_Grade"])}
    submissions = {r.submission_id: r.broken_rules for r in store.read_table(spark, root, "quarantine_submissions").collect()}
    # the assignment and the enrollment went in the same round; without the assignment nobody asks for the enrollment
    assert submissions == {102: ["submissions.assignment_id"], 103: ["rule_submit_enrolled"], 104: ["UQ_Sub"]}


def test_stored_tables_come_out_clean(spark, data_root, scratch):
    root, data = os.path.join(scratch, "clean"), Tables(spark, os.path.join(data_root, "sf0.001"))
    removed = consistency.consistent_snapshot(data, root=root)
    clean = Tables(spark, None, {n: store.read_table(spark, root, n) for n in RAW_TABLES})
    assert rules.rule_summary(clean).where("violations > 0").count() == 0
    for name in RAW_TABLES:
        gone = removed.where(f"table_name = '{name}'").count()
        assert store.read_table(spark, root, f"quarantine_{name}").count() == gone
        assert clean.raw(name).count() + gone == data.raw(name).distinct().count()
    assert consistency.consistent_snapshot(clean).count() == 0


def new_rows(spark, **tables):
    return {name: df for name, df in ((n, make_tables(spark, **{n: rows}).raw(n)) for n, rows in tables.items())}


def test_only_rows_without_fault_are_added(spark, scratch):
    t = world(spark, enrollments=[enrollment(1, 1, 1)], submissions=[submission(101, 11, 1)], grades=[grade(1, 101, "9.00")])
    batch = new_rows(spark,
                     enrollments=[enrollment(10, 2, 1), enrollment(10, 2, 1), enrollment(11, 2, 1), enrollment(12, 1, 1), enrollment(13, 2, 3)],
                     submissions=[submission(110, 11, 2), submission(111, 12, 2), submission(112, 11, 1, attempt=2)],
                     grades=[grade(10, 110, "5.00"), grade(11, 111, "5.00"), grade(12, 112, "50.00"), grade(13, 112, "5.00"), grade(14, 101, "5.00")])
    root = os.path.join(scratch, "rows")
    after, outcomes = consistency.add_batch(t, batch, root)
    assert {r.row_id: (r.accepted, r.broken_rules) for r in outcomes.where("table_name = 'grades'").collect()} == {
        10: (True, []), 11: (False, ["grades.submission_id"]), 12: (False, ["rule_score_max"]), 13: (False, ["UQ_Grade"]), 14: (False, ["UQ_Grade"])}
    assert {r.row_id: r.broken_rules for r in outcomes.where("table_name = 'enrollments'").collect()} == {
        10: [], 11: ["UQ_Enroll"], 12: ["UQ_Enroll"], 13: ["rule_enroll_published"]}
    assert {r.row_id: r.broken_rules for r in outcomes.where("table_name = 'submissions'").collect()} == {
        110: [], 111: ["rule_submit_enrolled"], 112: []}
    assert sorted(r.grade_id for r in after.grades_all.collect()) == [1, 10]
    assert store.read_table(spark, root, "refused_enrollments").count() == 3


def test_one_refused_row_refuses_its_table(spark, scratch):
    t = world(spark, enrollments=[], submissions=[], grades=[])
    batch = new_rows(spark, enrollments=[enrollment(10, 2, 1), enrollment(13, 2, 3)], submissions=[])
    after, outcomes = consistency.add_batch(t, batch, os.path.join(scratch, "rows"), all_or_nothing=True)
    assert after.enrollments_all.count() == 0
    assert {(r.row_id, r.accepted) for r in outcomes.collect()} == {(10, False), (13, False)}
