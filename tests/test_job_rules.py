"""Refusal reasons and ordering of the batch jobs on hand-built rows."""

import os

from courselake.plans import course_changes, store
from tests.builders import course, d, log, make_tables, ts


def rec(rid, sid, cid, status="Clicked", when="2026-01-01 00:00:00"):
    return {"recommendation_id": rid, "student_id": sid, "course_id": cid, "reason": None, "score": d("0.5000"),
            "status": status, "created_at": ts(when)}


def test_modules_go_together_or_not_at_all(spark, scratch):
    def module(mid, cid, materials=()):
        return {"module_id": mid, "course_id": cid, "title": "m", "order_index": mid, "materials": list(materials)}

    t = make_tables(spark, courses=[course(1), course(2), course(3, status="Draft")],
                    modules=[module(1, 1), module(2, 1), module(3, 2), module(4, 2), module(5, 3)])
    root = os.path.join(scratch, "modules")
    wanted = t.modules.where("module_id in (1, 2, 3, 5)")
    assert [tuple(r) for r in course_changes.delete_modules_together(t, root=root, wanted=wanted).collect()] == [(1, 2)]
    assert store.read_table(spark, root, "modules").count() == 5
    assert course_changes.delete_modules_together(t, root=root, wanted=wanted.where("module_id <> 2")).count() == 0
    assert sorted(r.module_id for r in store.read_table(spark, root, "modules").collect()) == [2, 4]


def test_new_materials_join_the_stored_ones(spark, scratch):
    root, old = os.path.join(scratch, "materials"), {"material_id": 70, "title": "old", "material_type": "Link", "order_index": 1}
    t = make_tables(spark, modules=[{"module_id": 7, "course_id": 3, "title": "Sets", "order_index": 1, "materials": [old]},
                                    {"module_id": 9, "course_id": 3, "title": "Maps", "order_index": 2, "materials": []}])
    got = course_changes.materials_expand(t, root=root)
    assert got.count() == 10 and got.where("title = 'Reference Link: Sets'").first().content_url == "/course/3/module/7/reference"
    ids = [m.material_id for r in store.read_table(spark, root, "modules").collect() for m in r.materials]
    assert len(ids) == len(set(ids)) == 11 and 70 in ids
