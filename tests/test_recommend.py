"""The pruned recommender equals a brute-force enumeration of all candidates."""

import random
from collections import defaultdict

from courselake.operators import recommend
from tests.builders import course, d, enrollment, make_tables, ts, user


def rec(rid, sid, cid, status):
    return {"recommendation_id": rid, "student_id": sid, "course_id": cid, "reason": None, "score": d("0.5000"),
            "status": status, "created_at": ts("2026-01-01 00:00:00")}


def test_pruned_equals_brute_force(spark):
    rnd = random.Random(5)
    users = [user(i, rnd.choice(["Student", "Student", "student ", "Instructor"])) for i in range(1, 41)]
    courses = [course(c, category=rnd.choice([1, 1, 1, 2, 3, None]),
                      status=rnd.choice(["Published", "Published", "published ", "Draft"])) for c in range(1, 61)]
    enrollments, eid = [], 1
    for _ in range(400):
        # course 1-5 are hot; ties in popularity are common
        c = rnd.choice([1, 2, 3, 4, 5] * 3 + list(range(6, 61)))
        enrollments.append(enrollment(eid, rnd.randint(1, 40), c, rnd.choice(["Active", "Dropped", "Completed"])))
        eid += 1
    enrollments.append(dict(enrollments[0]))  # an exact repeat
    recs = [rec(i, rnd.randint(1, 40), rnd.choice([1, 2, 3, 4, 5, 6, 7]),
                rnd.choice(["Shown", "Clicked", "Enrolled", "Ignored", "shown "])) for i in range(1, 200)]
    t = make_tables(spark, users=users, courses=courses, enrollments=enrollments, recommendations=recs)
    got = {(r.student_id, r.course_id): (r.rank, r.popularity) for r in recommend.recommend_courses(t).collect()}

    norm = lambda x: x.rstrip(" ").lower()
    cat = {c["course_id"]: c["category_id"] for c in courses}
    published = {c["course_id"] for c in courses if norm(c["status"]) == "published" and c["category_id"] is not None}
    popularity = defaultdict(set)
    for e in enrollments:
        popularity[e["course_id"]].add(e["enrollment_id"])
    want = {}
    for u in users:
        if norm(u["role"]) != "student":
            continue
        sid = u["user_id"]
        mine = {e["course_id"] for e in enrollments if e["student_id"] == sid}
        cats = {cat[c] for c in mine if cat.get(c) is not None}
        seen = {r["course_id"] for r in recs if r["student_id"] == sid
                and norm(r["status"]) in ("shown", "clicked", "enrolled")}
        cands = [c for c in published if cat[c] in cats and c not in mine and c not in seen]
        cands.sort(key=lambda c: (-len(popularity[c]), c))
        for rank, c in enumerate(cands[:5], start=1):
            want[(sid, c)] = (rank, len(popularity[c]))
    assert got == want
