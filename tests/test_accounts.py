"""Merging accounts on made-up tables."""

import os
import random

from builders import course, enrollment, make_tables, post, user

from courselake.plans import accounts, store


def test_chains_of_shared_values_keep_the_smallest_id(spark, scratch):
    order = list(range(10, 50))
    random.Random(3).shuffle(order)
    # Neighbours in the chain share a name and an address by turns.
    chain = [user(u, username=f"Name{i // 2}" + " " * (i % 3), email=f"M{(i + 1) // 2}@x.test".upper() if i % 2 else f"m{(i + 1) // 2}@x.test")
             for i, u in enumerate(order)]
    blank = [{**user(u), "username": " ", "email": None} for u in (1, 2)]
    t = make_tables(spark, users=[*chain, *blank, user(3)], courses=[course(1, instructor=49)],
                    enrollments=[enrollment(1, 49, 1)] * 2 + [enrollment(2, 10, 1), enrollment(3, 3, 1)],
                    forum_posts=[post(1, 1, uid=49, creator=49), post(2, 1, uid=3, creator=49)])
    root = os.path.join(scratch, "merged")
    got = {r.user_id: (r.kept_user_id, r.moved) for r in accounts.merge_duplicate_accounts(t, root=root).collect()}
    assert got == {1: (1, 0), 2: (2, 0), 3: (3, 0), 10: (10, 0)} | {u: (10, 5 if u == 49 else 0) for u in range(11, 50)}
    assert set(store.current_versions(spark, root)) == {"users", "merged_accounts", "moved_references", "courses", "enrollments", "forum_posts"}
    after = t.with_tables(**{n: store.read_table(spark, root, n) for n in ("users", "courses", "enrollments", "forum_posts")})
    assert [r.student_id for r in after.enrollments_all.orderBy("enrollment_id").collect()] == [10, 10, 10, 3]
    assert {(r.user_id, r.thread_created_by) for r in after.forum_posts.collect()} == {(10, 10), (3, 10)}
    assert after.enrollments_all.columns == t.enrollments_all.columns
    assert accounts.merge_duplicate_accounts(after).filter("user_id <> kept_user_id").count() == 0
    assert accounts.merge_duplicate_accounts(make_tables(spark)).count() == 0
