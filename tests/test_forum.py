from courselake.operators import forum
from tests.builders import make_tables, post


def test_thread_depth_with_broken_chains(spark):
    posts = [post(1, 1), post(2, 1, parent=1), post(3, 1, parent=2), post(4, 1, parent=3),
             post(5, 2, parent=99),                       # dangling parent
             post(6, 3, parent=7), post(7, 3, parent=6),  # cycle
             post(8, 3, parent=6),                        # leads into the cycle
             post(9, 4, parent=9),                        # its own parent
             post(10, 4, parent=1)]                       # parent in another thread still resolves
    t = make_tables(spark, forum_posts=posts)
    got = {r.post_id: (r.root_post_id, r.depth, r.broken) for r in forum.post_thread_depth(t).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
                   5: (None, None, True), 6: (None, None, True), 7: (None, None, True), 8: (None, None, True),
                   9: (None, None, True), 10: (1, 1, False)}
