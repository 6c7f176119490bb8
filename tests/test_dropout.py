"""First days and dropout risk against plain Python."""

import datetime as dt
import os

import numpy as np
from builders import assignment, enrollment, log, make_tables, submission

from courselake.plans import dropout, store
from courselake.sources.raw import Tables


def plain_days(t):
    """Counts of every enrollment by looking at all rows."""
    logs = {(r.log_id, r.user_id, r.created_at) for r in t.logs_all.collect()}
    course_of = {r.assignment_id: r.course_id for r in t.assignments.collect()}
    by_user, handed_in = {}, {}
    for _, user, at in logs:
        by_user.setdefault(user, []).append(at)
    for r in t.submissions.collect():
        handed_in.setdefault((r.student_id, course_of.get(r.assignment_id)), []).append(r.submitted_at)
    out = {}
    for e in t.enrollments_all.collect():
        inside = lambda at: e.enroll_date <= at < e.enroll_date + dt.timedelta(30)
        at = [a for a in by_user.get(e.student_id, []) if inside(a)]
        out[e.enrollment_id] = len(at), len({a.date() for a in at}), sum(map(inside, handed_in.get((e.student_id, e.course_id), [])))
    return out


def test_borders_of_the_first_days(spark):
    times = ["2025-10-01 11:59:59", "2025-10-01 12:00:00", "2025-10-01 13:00:00", "2025-10-05 00:00:00", "2025-10-31 11:59:59", "2025-10-31 12:00:00"]
    t = make_tables(
        spark, interaction_logs=[log(i, 1, w) for i, w in enumerate(times)] * 2 + [log(99, None, times[1])], assignments=[assignment(1, 1), assignment(2, 2)],
        enrollments=[enrollment(1, 1, 1, when=times[1])] * 2 + [enrollment(2, 1, 2, when="2025-10-31 12:00:00"), enrollment(3, 2, 1)],
        submissions=[submission(i, a, 1, when=w) for i, (a, w) in enumerate([(1, times[1]), (1, times[5]), (2, times[5]), (2, times[0])])])
    got = {r.enrollment_id: (r.actions, r.active_days, r.submissions) for r in dropout.dropout_risk(t).collect()}
    assert got == plain_days(t) == {1: (4, 3, 1), 2: (1, 1, 1), 3: (0, 0, 0)}
    assert {r.risk for r in dropout.dropout_risk(t).collect()} == {None}
    assert dropout.dropout_risk(make_tables(spark)).count() == 0


def test_stored_enrollments(spark, data_root, scratch):
    t, root = Tables(spark, os.path.join(data_root, "sf0.01")), os.path.join(scratch, "risk")
    risks = {r.enrollment_id: r for r in dropout.dropout_risk(t, root=root).collect()}
    want = plain_days(t)
    ends = {r.enrollment_id: r.status.rstrip(" ").lower() for r in t.enrollments_all.collect()}
    assert {i: tuple(r)[1:4] for i, r in risks.items()} == {i: want[i] for i, s in ends.items() if s == "active"}
    ended = [i for i, s in ends.items() if s in ("dropped", "completed")]
    x = np.array([[1, *np.log1p(want[i])] for i in ended])
    y = np.array([ends[i] == "dropped" for i in ended])
    weights = {r.feature: r.weight for r in store.read_table(spark, root, "dropout_weights").collect()}
    w = np.array([weights[k] for k in ("intercept", *dropout.FEATURES)])
    # The loss is convex, so a slope of zero is its only minimum.
    slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) / len(y) + 0.02 * w * [0, 1, 1, 1]
    assert np.abs(slope).max() < 1e-10
    assert all(abs(r.risk - 1 / (1 + np.exp(-w @ [1, *np.log1p(want[i])]))) < 1e-12 for i, r in risks.items())
