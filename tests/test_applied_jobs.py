"""Jobs write what they decide: the result equals the dry run's and the written tables hold the changes."""

import pytest
from courselake.plans import course_changes, store
from tests.builders import assignment, course, enrollment, make_tables, submission, user


def module(mid, cid, materials=()):
    return {"module_id": mid, "course_id": cid, "title": "M", "order_index": 1,
            "materials": [(m, "t", "Video", "u", 1, None) for m in materials]}


def test_one_emptied_course_refuses_the_owners_whole_batch(spark, scratch):
    t = make_tables(spark, courses=[course(1, 100), course(2, 100), course(3, 200), course(4, 300, status="Draft")],
                    modules=[module(1, 1), module(2, 2), module(3, 2, [7]), module(4, 3), module(5, 3, [8]),
                             module(6, 4), module(7, 99)])
    got = {r.module_id: r.outcome for r in course_changes.delete_modules(t, root=scratch).collect()}
    assert got == {1: "refused", 2: "refused", 4: "deleted", 6: "deleted"}
    left = store.read_table(spark, scratch, "modules")
    assert {r.module_id for r in left.collect()} == {1, 2, 3, 5, 7}


def test_published_courses_need_an_instructor_and_a_module(spark, scratch):
    t = make_tables(spark, users=[user(100, "instructor "), user(5)], modules=[module(1, 1), module(2, 3)],
                    courses=[course(1), course(2), course(3, 5), course(4, status="Draft")])
    got = {r.course_id: (r.outcome, r.status) for r in course_changes.publish_courses(t, root=scratch).collect()}
    assert got == {1: ("accepted", "Published"), 2: ("no_module", "Draft"), 3: ("wrong_owner", None),
                   4: ("accepted", "Draft")}
    assert {r.course_id for r in store.read_table(spark, scratch, "courses").collect()} == {1, 2, 4}
    assert {r.module_id for r in store.read_table(spark, scratch, "modules").collect()} == {1}


def test_missing_submissions_are_inserted_once(spark, scratch):
    t = make_tables(spark, assignments=[assignment(1, 1, policy="RejectLate"), assignment(2, 1)],
                    enrollments=[enrollment(1, 5, 1), enrollment(1, 5, 1), enrollment(2, 6, 1, "Dropped")],
                    submissions=[submission(9, 2, 5)])
    got = course_changes.insert_missing_submissions(t, root=scratch).collect()
    assert [tuple(r) for r in got] == [(1, 5, True, "Rejected")]
    after = store.read_table(spark, scratch, "submissions")
    assert {r.submission_id for r in after.collect()} == {9, 10}
    assert course_changes.insert_missing_submissions(t.with_tables(submissions=after), root=scratch + "-2").count() == 0
