"""Catalog and listing semantics on hand-built rows."""

from courselake.operators import catalog, reports
from tests.builders import course, enrollment, make_tables, user


def world(spark):
    return make_tables(
        spark,
        users=[user(1, name="Bao"), user(2, name="An"), user(3, "instructor ", name="An"),
               user(4, "Guest", name="Zed"), user(5, "ADMIN", name="Ann"), user(6, name="An"),
               user(100, "Instructor", name="Teacher")],
        courses=[course(1, title="Data 101", code="D1"), course(2, title="Big_Data", code="D2", level="beginner "),
                 course(3, title="Cooking", code="C1"), course(4, title="Data 101", code="D1"),
                 course(5, title="Orphan", code="O1", instructor=999)],
        enrollments=[enrollment(1, 1, 1), enrollment(1, 1, 1), enrollment(2, 2, 1, "completed "),
                     enrollment(3, 1, 4), enrollment(4, 2, 2)])


def test_search_matches_case_insensitively_and_keeps_wildcards(spark):
    t = world(spark)
    ids = lambda **kw: sorted(r.course_id for r in catalog.catalog_search(t, **kw).collect())
    assert ids(q="DATA", level=None, status=None) == [1, 2, 4]
    assert ids(q="g_d", level=None, status=None) == [2]        # '_' matches any one character
    assert ids(q="data", level="Beginner", status="published") == [1, 2, 4]
    assert ids(q=None, level=None, status=None) == [1, 2, 3, 4]  # course 5's instructor is unknown


def test_users_ordered_groups_roles_and_breaks_ties_by_id(spark):
    rows = sorted(catalog.users_ordered(world(spark)).collect(), key=lambda r: r.position)
    assert [r.user_id for r in rows] == [2, 6, 1, 3, 100, 5, 4]
    assert [r.position for r in rows] == list(range(1, 8))


def test_top_courses_merge_equal_code_title_and_instructor(spark):
    rows = catalog.top_courses(world(spark)).collect()
    first = rows[0]
    # courses 1 and 4 share code, title and instructor: 2 + 1 enrollments, one completed
    assert (first.rank, first.course_code, first.enrollments, first.completed) == (1, "D1", 3, 1)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_completion_counts_repeats_once(spark):
    rows = {r.course_id: r for r in reports.report_course_completion(world(spark)).collect()}
    assert (rows[1].total_enrollments, rows[1].completed, str(rows[1].completion_rate_pct)) == (2, 1, "50.00")
    assert rows[3].total_enrollments == 0 and rows[3].completion_rate_pct is None
    assert 5 not in rows
