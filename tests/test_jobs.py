"""Batch jobs: outcomes, publishing as one snapshot, and re-runs that change nothing."""

import os

from courselake.operators import recommend
from courselake.plans import store
from courselake.sources.raw import Tables


def published(spark, base_dir, root):
    versions = store.current_versions(spark, root)
    return Tables(spark, base_dir, {n: store.read_table(spark, root, n) for n in versions})


def test_recommendations_publish_excludes_them_next_time(spark, sf001, scratch):
    first = recommend.recommend_courses(spark, sf001)
    root = os.path.join(scratch, "snap")
    recommend.publish_recommendations(spark, sf001, root=root)
    after = published(spark, sf001, root)
    second = recommend.recommend_courses(after)
    assert first.count() > 0
    assert second.join(first, ["student_id", "course_id"]).count() == 0


def test_publish_keeps_untouched_tables_and_orders_versions(spark, scratch):
    root = os.path.join(scratch, "snap")
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    first = store.publish(spark, root, {"a": a, "b": a})
    second = store.publish(spark, root, {"b": b})
    assert second > first
    versions = store.current_versions(spark, root)
    assert versions == {"a": first, "b": second}
    assert store.read_table(spark, root, "b").first().x == 2
    assert store.read_table(spark, root, "a").first().x == 1
