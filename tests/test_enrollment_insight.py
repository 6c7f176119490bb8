"""First open course and above-average enrollment on made-up tables."""

import random

from builders import course, enrollment, make_tables, user

from courselake.operators.enrollment_insight import above_average_enrollment, first_open_course
from courselake.operators.insight import courses_taken_together


def test_first_open_course_equals_a_scan(spark):
    rng = random.Random(5)
    status = {c: rng.choice(["Published", "published ", "Draft"]) for c in rng.sample(range(1, 60), 25)}
    live = sorted(c for c, s in status.items() if s != "Draft")
    taken = {s: set(rng.sample(live, rng.randint(0, len(live) - 1))) | {999} for s in range(1, 40)} | {40: set(live), 41: set()}
    rows = [enrollment(i, s, c) for i, (s, c) in enumerate(((s, c) for s in taken for c in taken[s] for _ in range(2)), 1)]
    t = make_tables(spark, users=[user(s) for s in taken] + [user(100, "Admin")], courses=[course(c, status=s) for c, s in status.items()],
                    enrollments=rows)
    assert {r.student_id: r.course_id for r in first_open_course(t).collect()} == {
        s: min(set(live) - own, default=None) for s, own in taken.items()}
    assert [r.course_id for r in first_open_course(make_tables(spark, users=[user(1)])).collect()] == [None]


def test_a_course_at_the_average_is_not_above_it(spark):
    rows = [enrollment(i, i, c) for i, c in enumerate([1, 1, 1, 2, 2, 3, 99, 99, 99, 99], 1)] + [enrollment(1, 1, 1)]
    t = make_tables(spark, courses=[course(c) for c in (1, 2, 3)], enrollments=rows)
    assert [tuple(r) for r in above_average_enrollment(t).collect()] == [(1, 3, 2.0)]
    assert above_average_enrollment(make_tables(spark)).count() == 0


def test_pairs_of_a_student_with_many_courses_are_all_counted(spark):
    rows = [enrollment(i, s, c) for i, (s, c) in enumerate(((s, c) for s in (1, 2, 3) for c in range(1, 40) if c % s == 0), 1)]
    t = make_tables(spark, enrollments=rows)
    whole = courses_taken_together(t, top_n=50)
    assert whole.count() == 39 * 38 and whole.where("course_id = 6 and other_course_id = 12").first().shared == 3
    assert whole.exceptAll(courses_taken_together(t, top_n=50, block=7)).count() == 0
