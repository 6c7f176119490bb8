import numpy as np

from courselake.llm import vector_search
from courselake.llm.common import read_table
from courselake.llm.partition_router import balanced_parts, neighbour_graph


def plain(rows, every=20, k=20):
    """query -> [(vec_id, score)] by comparing all pairs."""
    good = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    return {q: sorted(((i, float((v * good[q]).sum())) for i, v in good.items() if i != q and len(v) == len(good[q])),
                      key=lambda x: (-x[1], x[0]))[:k] for q in good if q % every == 0}


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_odd_vectors_and_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=8) * rng.uniform(0.5, 3)).tolist()) for i in range(500)]
    rows += [(1000 + i, rows[40][1]) for i in range(300)]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8), (2080, []), (2100, [1.0, 2.0]), (2101, [3.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows] + [(*rows[3], 1, 2), (*rows[20], 1, 2), (None, [1.0] * 8, 1, 2)],
                                  "vec_id long, embedding array<double>, id int, length int")
    assert found(vector_search.nearest_vectors(table, parts=1)) == {q: best for q, best in plain(rows).items() if best}
    assert vector_search.nearest_vectors(table.limit(0)).count() == 0


def test_split_blocks_give_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(700)]
    monkeypatch.setattr(vector_search, "BLOCK", 90)
    monkeypatch.setattr(vector_search, "QUERIES", 10)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(vector_search.nearest_vectors(table, parts=1)) == plain(rows)


def test_recall_through_learned_partitions(spark, data_root):
    """Nine of ten neighbours are found, in stored vectors without clusters and in clustered ones that need few partitions."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    clustered = [(i, (centres[i % 40] + rng.normal(0, 0.2, 16)).tolist()) for i in range(6000)]
    stored = [(r.vec_id, r.embedding) for r in read_table(spark, f"{data_root}/sf0.1", "embeddings").collect()]
    for rows in (clustered, stored):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        ours, all_pairs = found(vector_search.nearest_vectors(table)), plain(rows)
        assert ours.keys() == all_pairs.keys() and all(len(best) == 20 for best in ours.values())
        hits = sum(len({i for i, _ in best} & {i for i, _ in all_pairs[q]}) for q, best in ours.items())
        assert hits >= 0.9 * 20 * len(ours)


def test_clusters_fall_into_parts_of_equal_size():
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 10
    vectors = np.repeat(centres, 64, 0) + rng.normal(0, 0.3, (512, 8))
    near = neighbour_graph(vectors, 10)
    part = balanced_parts(near, 8)
    assert (np.bincount(part) == 64).all() and (part[near] == part[:, None]).mean() > 0.8
