"""Final grade and progress on hand-built rows, including the odd cases."""

from decimal import Decimal

from courselake.operators import progress, reports
from tests.builders import assignment, course, enrollment, grade, make_tables, submission, user


def small_world(spark):
    return make_tables(
        spark,
        users=[user(1), user(2), user(100, "Instructor")],
        courses=[course(1), course(2), course(3)],
        assignments=[assignment(11, 1, "10.00"), assignment(12, 1, "20.00"), assignment(13, 1, "0.00"),
                     assignment(21, 2, "50.00")],
        enrollments=[enrollment(1, 1, 1), enrollment(2, 2, 1, "Dropped"), enrollment(3, 1, 3),
                     enrollment(3, 1, 3),  # exact repeat
                     enrollment(4, 1, 2, "Completed"), enrollment(5, 1, 2, "Active")],  # pair twice, two ids
        submissions=[submission(101, 11, 1, attempt=1), submission(102, 11, 1, attempt=2),
                     submission(103, 12, 1, status="Rejected"), submission(104, 13, 1),
                     submission(105, 11, 2, status="Submitted"), submission(106, 21, 1)],
        grades=[grade(1, 101, "6.00"), grade(2, 102, "9.50"), grade(3, 103, "20.00"), grade(4, 104, "5.00"),
                grade(5, 106, "33.33"), grade(5, 106, "33.33"), grade(6, 106, "12.00")],
    )


def test_final_grade_best_attempt_missing_as_zero(spark):
    t = small_world(spark)
    got = {(r.student_id, r.course_id): (r.assignments, r.final_grade)
           for r in progress.course_final_grade(t).collect()}
    # course 1: best of 6.00/9.50 on 10 -> 95; Rejected 20/20 ignored -> 0; max 0 -> 0; mean 31.666.. -> 31.67
    assert got[(1, 1)] == (3, Decimal("31.67"))
    assert got[(2, 1)] == (3, Decimal("0.00"))
    # course 2: 33.33 / 50 = 66.66 %
    assert got[(1, 2)] == (1, Decimal("66.66"))
    # course 3 has no assignments: null
    assert got[(1, 3)] == (0, None)
    assert len(got) == 4


def test_progress_and_passed(spark):
    t = small_world(spark)
    prog = {(r.student_id, r.course_id): (r.done, r.progress_pct) for r in progress.course_progress(t).collect()}
    assert prog[(1, 1)] == (2, Decimal("66.67"))  # 11 and 13 graded, 12 rejected
    assert prog[(1, 3)] == (0, Decimal("0.00"))
    assert progress.passed_courses(t).count() == 0


def test_student_performance_counts_rejected_grades(spark):
    t = small_world(spark)
    rows = {(r.student_id, r.course_id, r.enroll_status): r for r in reports.report_student_performance(t).collect()}
    r = rows[(1, 1, "Active")]
    # grades on 101, 102, 103 (Rejected) and 104: four grades, mean of 6, 9.5, 20, 5 = 10.125 -> 10.13
    assert (r.total_assignments, r.graded_count, r.avg_score, r.progress_pct) == (3, 4, Decimal("10.13"),
                                                                                  Decimal("66.67"))
    # the pair enrolled twice with two statuses gives two rows
    assert (1, 2, "Completed") in rows and (1, 2, "Active") in rows
    assert rows[(1, 2, "Active")].graded_count == 2
