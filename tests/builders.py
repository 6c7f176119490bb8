"""Small hand-built tables for tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from courselake.sources.raw import RAW_SCHEMAS, RAW_TABLES, Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(x) -> Decimal:
    return Decimal(str(x))


def make_tables(spark, **rows) -> Tables:
    """A Tables handle whose tables hold the given rows (dicts or tuples); the rest are empty."""
    frames = {}
    for name in RAW_TABLES:
        schema = RAW_SCHEMAS[name]
        data = rows.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) if isinstance(r, dict) else r for r in data]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(spark, None, frames)


def user(uid, role="Student", name=None, username=None, email=None, status="Active"):
    return {"user_id": uid, "username": username or f"user{uid}", "email": email or f"user{uid}@example.org",
            "full_name": name or f"Person {uid}", "role": role, "status": status,
            "created_at": ts("2025-09-01 00:00:00")}


def course(cid, instructor=100, status="Published", category=1, title=None, code=None, level="Beginner"):
    return {"course_id": cid, "course_code": code or f"C{cid:03d}", "title": title or f"Course {cid}",
            "instructor_id": instructor, "category_id": category, "level": level, "price": d("10.00"),
            "status": status, "created_at": ts("2025-09-01 00:00:00")}


def assignment(aid, cid, max_score="10.00", atype="Assignment", deadline="2026-01-10 23:59:00",
               policy="AcceptLate", questions=None):
    return {"assignment_id": aid, "course_id": cid, "title": f"A{aid}", "atype": atype, "max_score": d(max_score),
            "deadline": ts(deadline), "late_policy": policy, "penalty_pct": d("0.00"),
            "created_at": ts("2025-09-01 00:00:00"), "questions": questions}


def enrollment(eid, sid, cid, status="Active", when="2025-10-01 00:00:00"):
    return {"enrollment_id": eid, "student_id": sid, "course_id": cid, "enroll_date": ts(when), "status": status,
            "progress_percent": d("0.00"), "completed_at": None}


def submission(sub_id, aid, sid, status="Graded", attempt=1, when="2026-01-05 10:00:00", late=False, answers=None):
    return {"submission_id": sub_id, "assignment_id": aid, "student_id": sid, "submitted_at": ts(when),
            "content_url": None, "is_late": late, "status": status, "attempt": attempt, "answers": answers}


def grade(gid, sub_id, score, by=None, when="2026-01-06 10:00:00"):
    return {"grade_id": gid, "submission_id": sub_id, "score": d(score), "feedback": None, "graded_by": by,
            "graded_at": ts(when)}


def log(lid, uid, when, session="S1", action="ViewCourse", duration=10, received=None, entity_type=None,
        entity_id=None):
    return {"log_id": lid, "user_id": uid, "session_id": session, "action_type": action, "entity_type": entity_type,
            "entity_id": entity_id, "duration_sec": duration, "created_at": ts(when),
            "received_at": ts(received or when)}


def post(pid, thread, parent=None, uid=1, when="2026-01-01 00:00:00", course_id=1, creator=1):
    return {"post_id": pid, "thread_id": thread, "course_id": course_id, "thread_title": f"T{thread}",
            "thread_created_by": creator, "user_id": uid, "content": "text", "parent_post_id": parent,
            "created_at": ts(when)}
