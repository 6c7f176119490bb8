"""Published changes and exact results on small made-up tables."""

import datetime as dt
import os
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from builders import assignment, course, enrollment, grade, make_tables, submission, user

from courselake.operators.catalog import catalog_search
from courselake.operators.progress import course_final_grade
from courselake.plans import store


def test_final_grades_equal_exact_fractions(spark):
    rng = random.Random(3)
    maxima = ["30.00", "7.00", "12.50", "100.00", "3.00"]
    assignments, submissions, grades, want = [], [], [], {}
    for cid in range(1, 61):
        parts = [(rng.choice(maxima), rng.randrange(0, 300)) for _ in range(rng.randint(1, 6))]
        for k, (top, cents) in enumerate(parts):
            aid = cid * 10 + k
            assignments.append(assignment(aid, cid, top))
            submissions.append(submission(aid, aid, 1))
            grades.append(grade(aid, aid, Decimal(cents) / 100))
        exact = sum(Fraction(cents, 1) / Fraction(top) for top, cents in parts) / len(parts)
        cents = exact * 100
        want[cid] = Decimal((2 * cents.numerator + cents.denominator) // (2 * cents.denominator)) / 100
    t = make_tables(spark, users=[user(1), user(100, "Instructor")], courses=[course(c) for c in want], assignments=assignments,
                    submissions=submissions, grades=grades, enrollments=[enrollment(c, 1, c) for c in want])
    got = {r.course_id: r.final_grade for r in course_final_grade(t).collect()}
    assert got == {c: w.quantize(Decimal("0.01"), ROUND_HALF_UP) for c, w in want.items()}


def test_search_ignores_blanks_around_inputs(spark):
    t = make_tables(spark, users=[user(100, "Instructor")], courses=[course(1), course(2, category=2)],
                    categories=[(1, "data studies ", None), (2, "Art", None)])
    assert [r.course_id for r in catalog_search(t, q=" ", level="", category="Data Studies  ", status=None).collect()] == [1]
    assert catalog_search(t, q="", level=None, category=" ", status=" ").count() == 2


def test_a_slow_publish_keeps_what_was_published_meanwhile(spark, scratch, monkeypatch):
    root, rows = os.path.join(scratch, "snap"), spark.range(1)
    write, inner = store.write_text, []

    def meanwhile(*args):
        if not inner:
            inner.append(True)
            store.publish(spark, root, {"b": rows})
        write(*args)

    monkeypatch.setattr(store, "write_text", meanwhile)
    store.publish(spark, root, {"a": rows})
    assert set(store.current_versions(spark, root)) == {"a", "b"}
