"""Integrity rules of the platform schema, reported as DataFrames of violations.

The platform enforces these rules row by row at write time and aborts the
whole statement on the first offender. Here every rule is a query over
whole tables that returns the offending rows, so a batch job can route
them aside and a nightly check can count them.

* checks       domain, range and pattern checks, one pass per table
* unique       keys declared unique: per-key counts (partially aggregated),
               then the offending keys joined back to their rows
* foreign keys anti-joins on the non-null reference (null passes)
* lengths      text longer than the declared column size
* single rules role, status and policy rules between tables
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import certificate_code, conform, in_values, is_value, key
from courselake.operators.progress import access_pairs, materials_frame
from courselake.session import run_dir
from courselake.sources.raw import REPEAT_KEYS, as_tables

# ---------------------------------------------------------------------------
# nested entities


def questions_frame(t) -> DataFrame:
    """One row per question with its assignment_id."""
    q = t.assignments.select("assignment_id", F.explode("questions").alias("q"))
    return q.select(F.col("q.question_id").alias("question_id"), "assignment_id",
                    F.col("q.question_text").alias("question_text"), F.col("q.points").alias("points"),
                    F.col("q.options").alias("options"))


def options_frame(t) -> DataFrame:
    """One row per answer option with its question_id."""
    o = questions_frame(t).select("question_id", F.explode("options").alias("o"))
    return o.select(F.col("o.option_id").alias("option_id"), "question_id",
                    F.col("o.option_text").alias("option_text"), F.col("o.is_correct").alias("is_correct"))


def answers_frame(t) -> DataFrame:
    """One row per submission answer with its submission_id."""
    a = t.submissions.select("submission_id", F.explode("answers").alias("a"))
    return a.select(F.col("a.answer_id").alias("answer_id"), "submission_id",
                    F.col("a.question_id").alias("question_id"),
                    F.col("a.selected_option_id").alias("selected_option_id"))


# ---------------------------------------------------------------------------
# domain, range and pattern checks

# rule id, entity, failing condition; listed values compare ignoring case and trailing blanks.
def _not_in(c: str, values) -> Column:
    return ~in_values(c, values)


def _outside(c: str, lo, hi) -> Column:
    return (F.col(c) < lo) | (F.col(c) > hi)



def _checks() -> dict[str, list[tuple[str, str, object]]]:
    """Per entity: (rule id, column the rule reads, failing condition)."""
    return {
        "users": [
            ("CK_Users_Username_Length", "username", lambda: F.length(F.rtrim("username")) < 3),
            ("CK_Users_Role", "role", lambda: _not_in("role", ("Student", "Instructor", "Admin"))),
            ("CK_Users_Status", "status", lambda: _not_in("status", ("Active", "Inactive", "Banned"))),
            ("CK_Users_Email", "email", lambda: ~F.col("email").like("%_@_%._%")),
        ],
        "courses": [
            ("CK_Courses_Level", "level", lambda: _not_in("level", ("Beginner", "Intermediate", "Advanced"))),
            ("CK_Courses_Status", "status", lambda: _not_in("status", ("Draft", "Published", "Archived"))),
            ("CK_Courses_Price", "price", lambda: F.col("price") < 0),
        ],
        "materials": [
            ("CK_Materials_Type", "material_type",
             lambda: _not_in("material_type", ("Document", "Video", "Link", "Slide"))),
        ],
        "enrollments": [
            ("CK_Enroll_Status", "status", lambda: _not_in("status", ("Active", "Completed", "Dropped"))),
            ("CK_Enroll_Progress", "progress_percent", lambda: _outside("progress_percent", 0, 100)),
        ],
        "assignments": [
            ("CK_Assign_Type", "atype", lambda: _not_in("atype", ("Assignment", "Quiz", "Exam"))),
            ("CK_Assign_Late", "late_policy", lambda: _not_in("late_policy", ("AcceptLate", "RejectLate", "Penalty"))),
            ("CK_Assign_Max", "max_score", lambda: F.col("max_score") <= 0),
            ("CK_Assign_Penalty", "penalty_pct", lambda: _outside("penalty_pct", 0, 100)),
        ],
        "questions": [
            ("CK_Q_Points", "points", lambda: F.col("points") <= 0),
        ],
        "submissions": [
            ("CK_Sub_Status", "status", lambda: _not_in("status", ("Submitted", "Graded", "Rejected"))),
        ],
        "grades": [
            ("CK_Grade_Score", "score", lambda: F.col("score") < 0),
        ],
        "recommendations": [
            ("CK_Rec_Status", "status", lambda: _not_in("status", ("Shown", "Clicked", "Enrolled", "Ignored"))),
            ("CK_Rec_Score", "score", lambda: _outside("score", 0, 1)),
        ],
        "certificates": [
            ("CK_Cert_Pass", "final_score", lambda: F.col("final_score") < 80),
            ("CK_Cert_Range", "final_score", lambda: _outside("final_score", 0, 100)),
        ],
    }


ID_COLUMN = {"users": "user_id", "categories": "category_id", "courses": "course_id", "modules": "module_id",
             "materials": "material_id", "enrollments": "enrollment_id", "assignments": "assignment_id",
             "questions": "question_id", "question_options": "option_id", "submissions": "submission_id",
             "student_answers": "answer_id", "grades": "grade_id", "certificates": "certificate_id",
             "recommendations": "recommendation_id", "forum_posts": "post_id", "interaction_logs": "log_id"}


def entity_frame(t, entity: str, once: bool = True) -> DataFrame:
    """The rows of one entity, nested ones unnested.

    With ``once`` exact repeated rows are dropped (a shuffle of the table).
    Rules pass ``once=False``: a copy breaks the same rules as its original
    with the same row id, so de-duplicating the few violation rows gives
    the same result as de-duplicating the whole table first.
    """
    if entity == "materials":
        return materials_frame(t)
    if entity == "questions":
        return questions_frame(t)
    if entity == "question_options":
        return options_frame(t)
    if entity == "student_answers":
        return answers_frame(t)
    if once and entity in REPEAT_KEYS:
        return t.once(entity)
    return t.raw(entity)


def check_rule_ids() -> list[str]:
    return [rid for rules in _checks().values() for rid, _, _ in rules]


def rule_checks(src, data_dir=None) -> DataFrame:
    """Rows breaking the domain, range and pattern checks: (rule_id, entity, row_id)."""
    t = as_tables(src, data_dir)
    parts = []
    for entity, rules in _checks().items():
        df = entity_frame(t, entity, once=False)
        failing = F.array(*[F.when(cond(), F.lit(rid)) for rid, _, cond in rules])
        hits = (df.select(F.col(ID_COLUMN[entity]).alias("row_id"), F.explode(failing).alias("rule_id"))
                .filter(F.col("rule_id").isNotNull())
                .select("rule_id", F.lit(entity).alias("entity"), "row_id"))
        parts.append(hits)
    out = reduce(DataFrame.unionByName, parts).distinct()
    return conform(out, "rule_id string, entity string, row_id bigint")


# ---------------------------------------------------------------------------
# unique keys

UNIQUE_RULES = [
    ("UQ_Users_Username", "users", [("username", True)]),
    ("UQ_Users_Email", "users", [("email", True)]),
    ("UQ_Categories_Name", "categories", [("category_name", True)]),
    ("UQ_Courses_Code", "courses", [("course_code", True)]),
    ("UQ_Modules_Order", "modules", [("course_id", False), ("order_index", False)]),
    ("UQ_Enroll", "enrollments", [("student_id", False), ("course_id", False)]),
    ("UQ_Sub", "submissions", [("assignment_id", False), ("student_id", False), ("attempt", False)]),
    ("UQ_Ans", "student_answers", [("submission_id", False), ("question_id", False)]),
    ("UQ_Grade", "grades", [("submission_id", False)]),
    ("UQ_Cert", "certificates", [("student_id", False), ("course_id", False)]),
]


def _duplicate_keys(t):
    """Per unique rule: (keyed rows, keys held by two or more distinct rows with their group size)."""
    for rid, entity, cols in UNIQUE_RULES:
        df = entity_frame(t, entity, once=False)
        keyed = df.select(F.col(ID_COLUMN[entity]).alias("row_id"),
                          *[(key(c) if text else F.col(c)).alias(f"_k{i}") for i, (c, text) in enumerate(cols)])
        knames = [f"_k{i}" for i in range(len(cols))]
        # Copies share their row id, so distinct ids = distinct rows. Nearly all are distinct, so they are
        # shuffled first: counting them where they are read would only fill memory.
        dup_keys = (keyed.repartition(*knames, "row_id").groupBy(*knames).agg(F.countDistinct("row_id").alias("group_size"))
                    .filter("group_size > 1"))
        yield rid, entity, keyed, knames, dup_keys


def rule_unique(src, data_dir=None) -> DataFrame:
    """Rows sharing a declared-unique key: (rule_id, entity, row_id, group_size)."""
    t = as_tables(src, data_dir)
    parts = []
    for rid, entity, keyed, knames, dup_keys in _duplicate_keys(t):
        # only keys seen twice go back to their rows
        hits = keyed.join(dup_keys, [keyed[k].eqNullSafe(dup_keys[k]) for k in knames]).select(
            F.lit(rid).alias("rule_id"), F.lit(entity).alias("entity"), keyed["row_id"], "group_size")
        parts.append(hits)
    return conform(reduce(DataFrame.unionByName, parts).distinct(),
                   "rule_id string, entity string, row_id bigint, group_size bigint")


def unique_violation_counts(t) -> DataFrame:
    """(rule_id, violations) of the unique rules without listing rows: the rows of a duplicated key
    are its distinct row ids, so the count is the sum of the group sizes."""
    parts = [dup.agg(F.coalesce(F.sum("group_size"), F.lit(0)).alias("violations"))
             .select(F.lit(rid).alias("rule_id"), "violations")
             for rid, _, _, _, dup in _duplicate_keys(t)]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# foreign keys

# rule id (the referencing column), entity, referencing column, target entity, target column
FOREIGN_KEYS = [
    ("courses.instructor_id", "courses", "instructor_id", "users", "user_id"),
    ("courses.category_id", "courses", "category_id", "categories", "category_id"),
    ("modules.course_id", "modules", "course_id", "courses", "course_id"),
    ("assignments.course_id", "assignments", "course_id", "courses", "course_id"),
    ("enrollments.course_id", "enrollments", "course_id", "courses", "course_id"),
    ("forum_posts.course_id", "forum_posts", "course_id", "courses", "course_id"),
    ("recommendations.course_id", "recommendations", "course_id", "courses", "course_id"),
    ("certificates.course_id", "certificates", "course_id", "courses", "course_id"),
    ("enrollments.student_id", "enrollments", "student_id", "users", "user_id"),
    ("submissions.student_id", "submissions", "student_id", "users", "user_id"),
    ("grades.graded_by", "grades", "graded_by", "users", "user_id"),
    ("forum_posts.user_id", "forum_posts", "user_id", "users", "user_id"),
    ("forum_posts.thread_created_by", "forum_posts", "thread_created_by", "users", "user_id"),
    ("recommendations.student_id", "recommendations", "student_id", "users", "user_id"),
    ("certificates.student_id", "certificates", "student_id", "users", "user_id"),
    ("interaction_logs.user_id", "interaction_logs", "user_id", "users", "user_id"),
    ("submissions.assignment_id", "submissions", "assignment_id", "assignments", "assignment_id"),
    ("grades.submission_id", "grades", "submission_id", "submissions", "submission_id"),
    ("answers.question_id", "student_answers", "question_id", "questions", "question_id"),
    ("answers.selected_option_id", "student_answers", "selected_option_id", "question_options", "option_id"),
    ("forum_posts.parent_post_id", "forum_posts", "parent_post_id", "forum_posts", "post_id"),
]


#: Most missing keys that every task gets as a whole; more are joined by a shuffle.
FEW_KEYS = 200_000


def rows_without_key(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``rows`` whose ``keys`` no row of ``known`` has.

    Distinct keys are compared, not rows, and the missing ones are stored first. So their number is
    known when they go back to their rows: if they are few, the rows are neither shuffled nor sorted.
    """
    # One aggregation over both sides: whether either is small can't be told from its file size.
    both = rows.select(*keys, F.lit(False).alias("known")).unionByName(known.select(*keys, F.lit(True).alias("known")))
    missing = both.groupBy(*keys).agg(F.max("known").alias("known")).where("not known").drop("known")
    path = run_dir(rows.sparkSession, "missing-keys")
    missing.write.parquet(path)
    stored = rows.sparkSession.read.schema(missing.schema).parquet(path)
    return rows.join(F.broadcast(stored) if stored.count() <= FEW_KEYS else stored.hint("merge"), keys)


def rule_foreign_keys(src, data_dir=None) -> DataFrame:
    """Rows whose non-null reference names no row: (rule_id, entity, row_id, missing_value).

    Each table is read once for all its references. Their distinct values are compared with the ids
    of all targets in one anti-join, and only the few missing ones go back to their rows.
    """
    t = as_tables(src, data_dir)
    columns: dict[str, list[Column]] = {}
    targets = {}
    for rid, entity, col, target, tcol in FOREIGN_KEYS:
        columns.setdefault(entity, []).append(F.struct(F.lit(rid).alias("rule_id"), F.lit(target).alias("target"),
                                                       F.col(col).alias("missing_value")))
        targets[target] = tcol
    refs = reduce(DataFrame.unionByName, [
        entity_frame(t, entity, once=False).select(F.lit(entity).alias("entity"), F.col(ID_COLUMN[entity]).alias("row_id"),
                                                   F.inline(F.array(*refs)))
        for entity, refs in columns.items()]).filter("missing_value IS NOT NULL")
    known = reduce(DataFrame.unionByName, [
        entity_frame(t, target, once=False).select(F.lit(target).alias("target"), F.col(tcol).alias("missing_value"))
        for target, tcol in targets.items()])
    return conform(rows_without_key(refs, known, ["target", "missing_value"]).distinct(),
                   "rule_id string, entity string, row_id bigint, missing_value bigint")


# ---------------------------------------------------------------------------
# declared text lengths

# Column sizes of the platform schema, in characters (rule id = table.column).
LENGTH_LIMITS = [
    ("users.username", 50), ("users.email", 150), ("users.full_name", 150), ("users.role", 20),
    ("users.status", 20), ("categories.category_name", 100), ("categories.description", 500),
    ("courses.course_code", 20), ("courses.title", 200), ("courses.level", 20), ("courses.status", 20),
    ("modules.title", 200), ("modules.description", 500), ("materials.title", 200),
    ("materials.content_url", 500), ("assignments.title", 200), ("assignments.atype", 20),
    ("assignments.late_policy", 20), ("options.option_text", 500), ("submissions.content_url", 500),
    ("submissions.status", 20), ("forum_posts.thread_title", 200), ("recommendations.reason", 300),
    ("recommendations.status", 20), ("interaction_logs.action_type", 50), ("interaction_logs.entity_type", 50),
]

_LENGTH_ENTITY = {"options": "question_options"}


def own_conditions(entity: str) -> list[tuple[str, Column]]:
    """(rule id, failing condition) of the checks and length limits that read one row of ``entity`` alone."""
    found = [(rid, condition()) for rid, _, condition in _checks().get(entity, [])]
    for rid, limit in LENGTH_LIMITS:
        table, col = rid.split(".")
        if _LENGTH_ENTITY.get(table, table) == entity:
            found.append((rid, F.length(col) > limit))
    return found


def rule_not_null(src, data_dir=None) -> DataFrame:
    """Text values longer than the declared size (trailing blanks count): (rule_id, entity, row_id, length)."""
    t = as_tables(src, data_dir)
    by_entity: dict[str, list[tuple[str, str, int]]] = {}
    for rid, limit in LENGTH_LIMITS:
        table, col = rid.split(".")
        entity = _LENGTH_ENTITY.get(table, table)
        by_entity.setdefault(entity, []).append((rid, col, limit))
    parts = []
    for entity, rules in by_entity.items():
        df = entity_frame(t, entity, once=False)
        # One pass per table: an array of (rule, length) for the columns over their limit.
        over = F.array(*[F.when(F.length(c) > limit, F.struct(F.lit(rid).alias("rule_id"),
                                                              F.length(c).alias("length")))
                         for rid, c, limit in rules])
        hits = (df.select(F.col(ID_COLUMN[entity]).alias("row_id"), F.explode(over).alias("h"))
                .filter(F.col("h").isNotNull())
                .select("h.rule_id", F.lit(entity).alias("entity"), "row_id", "h.length"))
        parts.append(hits)
    return conform(reduce(DataFrame.unionByName, parts).distinct(),
                   "rule_id string, entity string, row_id bigint, length int")


# ---------------------------------------------------------------------------
# rules between tables


def _roles(t, id_col: str) -> DataFrame:
    return t.users.select(F.col("user_id").alias(id_col), "role")


def rule_course_owner(src, data_dir=None) -> DataFrame:
    """Courses owned by an existing user who is not an Instructor."""
    t = as_tables(src, data_dir)
    out = (t.courses.select("course_id", "instructor_id").join(_roles(t, "instructor_id"), "instructor_id")
           .filter(~is_value("role", "Instructor")))
    return conform(out, "course_id bigint, instructor_id bigint, role string")


def rule_enroll_student(src, data_dir=None) -> DataFrame:
    """Enrollments held by an existing user who is not a Student."""
    t = as_tables(src, data_dir)
    out = (t.enrollments_all.select("enrollment_id", "student_id", "course_id").join(_roles(t, "student_id"),
                                                                                     "student_id")
           .filter(~is_value("role", "Student")).distinct())
    return conform(out, "enrollment_id bigint, student_id bigint, course_id bigint, role string")


def rule_enroll_published(src, data_dir=None) -> DataFrame:
    """Enrollments in existing courses that are not Published."""
    t = as_tables(src, data_dir)
    out = (t.enrollments_all.select("enrollment_id", "student_id", "course_id")
           .join(t.courses.select("course_id", F.col("status").alias("course_status")), "course_id")
           .filter(~is_value("course_status", "Published")).distinct())
    return conform(out, "enrollment_id bigint, student_id bigint, course_id bigint, course_status string")


def rule_submit_enrolled(src, data_dir=None) -> DataFrame:
    """Submissions whose student has no Active/Completed enrollment in the assignment's course."""
    t = as_tables(src, data_dir)
    out = (t.submissions.select("submission_id", "assignment_id", "student_id")
           .join(t.assignments.select("assignment_id", "course_id"), "assignment_id")
           .join(access_pairs(t), ["student_id", "course_id"], "left_anti"))
    return conform(out, "submission_id bigint, assignment_id bigint, student_id bigint, course_id bigint")


def derived_submission_state(t) -> DataFrame:
    """Submissions with an existing assignment and their derived lateness and status."""
    graded = t.grades_all.select("submission_id").distinct().withColumn("_graded", F.lit(True))
    s = (t.submissions.select("submission_id", "assignment_id", "submitted_at", "is_late", "status")
         .join(t.assignments.select("assignment_id", "deadline", "late_policy"), "assignment_id")
         .join(graded, "submission_id", "left"))
    late = F.col("submitted_at") > F.col("deadline")
    status = (F.when(late & is_value("late_policy", "RejectLate"), F.lit("Rejected"))
              .when(is_value("status", "Rejected"), F.lit("Rejected"))
              .when(F.col("_graded"), F.lit("Graded"))
              .otherwise(F.lit("Submitted")))
    return (s.withColumn("derived_is_late", F.col("is_late") | late)
            .withColumn("derived_status", status)
            .withColumn("status_differs", key("derived_status") != key("status")))


def submission_policy(src, data_dir=None) -> DataFrame:
    """Derived lateness and status of every submission compared with the stored ones."""
    t = as_tables(src, data_dir)
    return conform(derived_submission_state(t), "submission_id bigint, derived_is_late boolean, "
                                                "derived_status string, status_differs boolean")


def published_without_module(src, data_dir=None) -> DataFrame:
    """Published courses that no module names."""
    t = as_tables(src, data_dir)
    out = (t.courses.filter(is_value("status", "Published")).select("course_id", "course_code", "title")
           .join(t.modules.select("course_id"), "course_id", "left_anti"))
    return conform(out, "course_id bigint, course_code string, title string")


def keep_module_failures(t, deleted: DataFrame) -> DataFrame:
    """Published courses a module deletion batch (``deleted`` has module_id) would leave empty."""
    modules = t.modules.select("module_id", "course_id")
    batch = modules.join(deleted.select("module_id").distinct(), "module_id", "left_semi")
    per_course = batch.groupBy("course_id").agg(F.count(F.lit(1)).alias("deleted_modules"))
    remaining = modules.join(batch, "module_id", "left_anti").select("course_id")
    return (per_course.join(t.courses.filter(is_value("status", "Published")).select("course_id"), "course_id",
                            "left_semi")
            .join(remaining, "course_id", "left_anti"))


def rule_keep_module(src, data_dir=None) -> DataFrame:
    """Published courses left without modules by deleting every module that has no material."""
    t = as_tables(src, data_dir)
    deleted = t.modules.filter(F.size("materials") == 0).select("module_id")
    return conform(keep_module_failures(t, deleted), "course_id bigint, deleted_modules bigint")


def rule_grader_role(src, data_dir=None) -> DataFrame:
    """Grades given by an existing user who is neither Instructor nor Admin."""
    t = as_tables(src, data_dir)
    out = (t.grades_all.select("grade_id", "submission_id", "graded_by").join(_roles(t, "graded_by"), "graded_by")
           .filter(~in_values("role", ("Instructor", "Admin"))).distinct())
    return conform(out, "grade_id bigint, submission_id bigint, graded_by bigint, role string")


def rule_score_max(src, data_dir=None) -> DataFrame:
    """Grades above the maximum score of the graded assignment."""
    t = as_tables(src, data_dir)
    out = (t.grades_all.select("grade_id", "submission_id", "score")
           .join(t.submissions.select("submission_id", "assignment_id"), "submission_id")
           .join(t.assignments.select("assignment_id", "max_score"), "assignment_id")
           .filter(F.col("score") > F.col("max_score")).distinct())
    return conform(out, "grade_id bigint, submission_id bigint, assignment_id bigint, score decimal(5,2), "
                        "max_score decimal(5,2)")


def rule_answer_option(src, data_dir=None) -> DataFrame:
    """Answers whose chosen (existing) option belongs to another question."""
    t = as_tables(src, data_dir)
    options = options_frame(t).select(F.col("option_id").alias("selected_option_id"),
                                      F.col("question_id").alias("option_question_id"))
    out = (answers_frame(t).filter(F.col("selected_option_id").isNotNull())
           .join(options, "selected_option_id")
           .filter(F.col("option_question_id") != F.col("question_id")))
    return conform(out, "answer_id bigint, submission_id bigint, question_id bigint, selected_option_id bigint, "
                        "option_question_id bigint")


def certificate_codes(src, data_dir=None) -> DataFrame:
    """Recomputed certificate codes next to the stored ones."""
    t = as_tables(src, data_dir)
    out = t.certificates.select("certificate_id", certificate_code("certificate_id").alias("expected_code"),
                                F.col("certificate_code").alias("stored_code"))
    return conform(out.withColumn("matches", F.col("expected_code") == F.col("stored_code")),
                   "certificate_id bigint, expected_code string, stored_code string, matches boolean")


# ---------------------------------------------------------------------------
# all rules together

SINGLE_RULES = {
    "rule_course_owner": rule_course_owner,
    "rule_enroll_student": rule_enroll_student,
    "rule_enroll_published": rule_enroll_published,
    "rule_submit_enrolled": rule_submit_enrolled,
    "published_without_module": published_without_module,
    "rule_grader_role": rule_grader_role,
    "rule_score_max": rule_score_max,
    "rule_answer_option": rule_answer_option,
}


def all_rule_ids() -> list[str]:
    return (check_rule_ids() + [r[0] for r in UNIQUE_RULES] + [r[0] for r in FOREIGN_KEYS]
            + [r[0] for r in LENGTH_LIMITS] + list(SINGLE_RULES))


def violations(src, data_dir=None, include_unique: bool = True) -> DataFrame:
    """Every violation of every rule: (rule_id, entity, row_id).

    Single rules report the id in their first column, against the table it
    belongs to.
    """
    t = as_tables(src, data_dir)
    own = []
    for entity in ID_COLUMN:
        if failing := own_conditions(entity):
            broken = F.filter(F.array(*(F.when(c, rid) for rid, c in failing)), lambda r: r.isNotNull())
            own.append(entity_frame(t, entity, once=False).select(
                F.explode(broken).alias("rule_id"), F.lit(entity).alias("entity"), F.col(ID_COLUMN[entity]).alias("row_id")))
    parts = [reduce(DataFrame.unionByName, own).distinct(), rule_foreign_keys(t).select("rule_id", "entity", "row_id")]
    if include_unique:
        parts.append(rule_unique(t).select("rule_id", "entity", "row_id"))
    single_entity = {"rule_course_owner": "courses", "rule_enroll_student": "enrollments",
                     "rule_enroll_published": "enrollments", "rule_submit_enrolled": "submissions",
                     "published_without_module": "courses", "rule_grader_role": "grades",
                     "rule_score_max": "grades", "rule_answer_option": "student_answers"}
    for rid, fn in SINGLE_RULES.items():
        df = fn(t)
        parts.append(df.select(F.lit(rid).alias("rule_id"), F.lit(single_entity[rid]).alias("entity"),
                               F.col(df.columns[0]).cast("bigint").alias("row_id")))
    return reduce(DataFrame.unionByName, parts)


def rule_summary(src, data_dir=None) -> DataFrame:
    """Violations per rule id, rules without violations included."""
    t = as_tables(src, data_dir)
    listed = violations(t, include_unique=False).groupBy("rule_id").agg(F.count(F.lit(1)).alias("violations"))
    counts = listed.unionByName(unique_violation_counts(t))
    # The registry of rule ids is a fixed list of under a hundred names.
    ids = t.spark.createDataFrame([(r,) for r in all_rule_ids()], "rule_id string")
    out = F.broadcast(ids).join(counts, "rule_id", "left").fillna(0, ["violations"])
    return conform(out, "rule_id string, violations bigint")


# Where nested entities live in the raw exports: entity -> (raw table, list column).
NESTED_IN = {"materials": ("modules", "materials"), "questions": ("assignments", "questions"),
             "question_options": ("assignments", "questions"), "options": ("assignments", "questions"),
             "student_answers": ("submissions", "answers"), "answers": ("submissions", "answers")}

# The column each cross-table rule is about.
SINGLE_RULE_COLUMNS = {
    "rule_course_owner": ("courses", "instructor_id"),
    "rule_enroll_student": ("enrollments", "student_id"),
    "rule_enroll_published": ("enrollments", "course_id"),
    "rule_submit_enrolled": ("submissions", "student_id"),
    "published_without_module": ("courses", "status"),
    "rule_grader_role": ("grades", "graded_by"),
    "rule_score_max": ("grades", "score"),
    "rule_answer_option": ("submissions", "answers"),
}


def rule_columns() -> list[tuple[str, str, str]]:
    """(raw table, top-level column, rule id) for every rule; nested entities map to their list column."""
    def place(entity: str, col: str) -> tuple[str, str]:
        return NESTED_IN.get(entity, (entity, col))

    out = []
    for entity, rules in _checks().items():
        out += [(*place(entity, col), rid) for rid, col, _ in rules]
    for rid, entity, cols in UNIQUE_RULES:
        out += [(*place(entity, c), rid) for c, _ in cols]
    for rid, entity, col, _, _ in FOREIGN_KEYS:
        out.append((*place(entity, col), rid))
    for rid, _ in LENGTH_LIMITS:
        table, col = rid.split(".")
        out.append((*place(table, col), rid))
    out += [(table, col, rid) for rid, (table, col) in SINGLE_RULE_COLUMNS.items()]
    return sorted(set(out))
