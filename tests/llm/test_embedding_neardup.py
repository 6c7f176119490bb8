import numpy as np

from courselake.llm.common import read_table
from courselake.llm.embedding_neardup import embedding_groups


def plain(rows, cosine=0.98):
    """(vec_id, n_links, component, kept) by comparing all pairs."""
    def usable(v, label):
        return label is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)

    good = [(i, np.array(v, float) / np.abs(v).max(), label) for i, v, label in rows if usable(v, label)]
    links = {i: set() for i, _, _ in rows}
    for i, v, label in good:
        for j, w, other in good:
            if i != j and label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i].add(j)
    low = {i: i for i in links}
    while (new := {i: min([low[i], *(low[j] for j in links[i])]) for i in links}) != low:
        low = new
    return sorted((i, len(links[i]), low[i], low[i] == i) for i in links)


def test_odd_and_clustered_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + rng.normal(0, 0.12 * (i % 3), 12)).tolist(), i % 2) for i in range(900)]
    rows += [(1000 + i, rows[3][1], 1) for i in range(70)] + [(1100 + i, [3.0 * x for x in rows[3][1]], 1) for i in range(5)]
    rows += [(2000, None, 1), (2001, [0.0] * 12, 1), (2002, [float("nan")] * 12, 1), (2003, [None] + [1.0] * 11, 1),
             (2004, [1.0, 0.0], 1), (2005, [0.99, 0.01], 1), (2006, rows[3][1], None), (2007, [], 1), (2008, [float("inf")] * 12, 1),
             (2009, [1e200] * 12, 1), (2010, [1e-200] * 12, 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, node int")
    assert sorted(map(tuple, embedding_groups(table).collect())) == plain(rows)
    assert embedding_groups(table.limit(0)).count() == 0


def test_stored_embeddings_equal_all_pairs(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    assert sorted(map(tuple, embedding_groups(table).collect())) == plain(rows)
