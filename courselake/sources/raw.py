"""Declared schemas of the twelve raw exports and the :class:`Tables` handle.

Every table is read with its declared schema, never inferred. Three tables
carry exact repeated rows (enrollments, grades, interaction_logs; a repeated
id always means a repeated row). ``Tables.once(name, *cols)`` keeps each row
once: projected to the columns a query needs and de-duplicated as a whole,
which hash-aggregates and collapses copies before the shuffle. Queries
whose result ignores repeats (distinct counts, min/max, existence) read the
raw table instead and skip the shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()
_TS, _D = T.TimestampNTZType(), T.DateType()
_DEC52, _DEC54, _DEC102 = T.DecimalType(5, 2), T.DecimalType(5, 4), T.DecimalType(10, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


MATERIAL = _struct(("material_id", _L, True), ("title", _S, True), ("material_type", _S, True),
                   ("content_url", _S, True), ("order_index", _I, True), ("created_at", _TS, True))
OPTION = _struct(("option_id", _L, True), ("option_text", _S, True), ("is_correct", _B, True))
QUESTION = _struct(("question_id", _L, True), ("question_text", _S, True), ("points", _DEC52, True),
                   ("options", T.ArrayType(OPTION, True), True))
ANSWER = _struct(("answer_id", _L, True), ("question_id", _L, True), ("selected_option_id", _L, True))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "categories": _struct(("category_id", _L, True), ("category_name", _S, True), ("description", _S, True)),
    "users": _struct(("user_id", _L, True), ("username", _S, True), ("email", _S, True),
                     ("full_name", _S, True), ("date_of_birth", _D, True), ("role", _S, True),
                     ("status", _S, True), ("created_at", _TS, True)),
    "courses": _struct(("course_id", _L, True), ("course_code", _S, True), ("title", _S, True),
                       ("description", _S, True), ("instructor_id", _L, True), ("category_id", _L, True),
                       ("level", _S, True), ("price", _DEC102, True), ("status", _S, True),
                       ("created_at", _TS, True)),
    "modules": _struct(("module_id", _L, True), ("course_id", _L, True), ("title", _S, True),
                       ("description", _S, True), ("order_index", _I, True),
                       ("materials", T.ArrayType(MATERIAL, True), True)),
    "assignments": _struct(("assignment_id", _L, True), ("course_id", _L, True), ("title", _S, True),
                           ("description", _S, True), ("atype", _S, True), ("max_score", _DEC52, True),
                           ("deadline", _TS, True), ("late_policy", _S, True), ("penalty_pct", _DEC52, True),
                           ("created_at", _TS, True), ("questions", T.ArrayType(QUESTION, True), True)),
    "enrollments": _struct(("enrollment_id", _L, True), ("student_id", _L, True), ("course_id", _L, True),
                           ("enroll_date", _TS, True), ("status", _S, True),
                           ("progress_percent", _DEC52, True), ("completed_at", _TS, True)),
    "submissions": _struct(("submission_id", _L, True), ("assignment_id", _L, True), ("student_id", _L, True),
                           ("submitted_at", _TS, True), ("content_url", _S, True), ("is_late", _B, True),
                           ("status", _S, True), ("attempt", _I, True),
                           ("answers", T.ArrayType(ANSWER, True), True)),
    "grades": _struct(("grade_id", _L, True), ("submission_id", _L, True), ("score", _DEC52, True),
                      ("feedback", _S, True), ("graded_by", _L, True), ("graded_at", _TS, True)),
    "certificates": _struct(("certificate_id", _L, True), ("student_id", _L, True), ("course_id", _L, True),
                            ("final_score", _DEC52, True), ("issued_at", _TS, True),
                            ("certificate_code", _S, True)),
    "recommendations": _struct(("recommendation_id", _L, True), ("student_id", _L, True),
                               ("course_id", _L, True), ("reason", _S, True), ("score", _DEC54, True),
                               ("status", _S, True), ("created_at", _TS, True)),
    "forum_posts": _struct(("post_id", _L, True), ("thread_id", _L, True), ("course_id", _L, True),
                           ("thread_title", _S, True), ("thread_created_by", _L, True), ("user_id", _L, True),
                           ("content", _S, True), ("parent_post_id", _L, True), ("created_at", _TS, True)),
    "interaction_logs": _struct(("log_id", _L, True), ("user_id", _L, True), ("session_id", _S, True),
                                ("action_type", _S, True), ("entity_type", _S, True), ("entity_id", _L, True),
                                ("duration_sec", _I, True), ("created_at", _TS, True),
                                ("received_at", _TS, True)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Tables whose exact repeated rows share their id; the key identifies a copy.
REPEAT_KEYS = {"enrollments": "enrollment_id", "grades": "grade_id", "interaction_logs": "log_id"}


class SchemaMismatch(ValueError):
    """A raw file whose columns or types differ from the declared schema."""


def _shape(schema: T.StructType) -> list:
    # Nullability is not part of what the exporter and the reader agree on.
    def strip(dt):
        if isinstance(dt, T.StructType):
            return tuple((f.name, strip(f.dataType)) for f in dt.fields)
        if isinstance(dt, T.ArrayType):
            return ("array", strip(dt.elementType))
        return dt.simpleString()
    return [(f.name, strip(f.dataType)) for f in schema.fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str, check: bool = False) -> DataFrame:
    """Read one raw table with its declared schema.

    With ``check`` the file footer schema is compared first (no data is
    read) and a difference raises :class:`SchemaMismatch`.
    """
    schema = RAW_SCHEMAS[name]
    path = table_path(data_dir, name)
    if check:
        found = spark.read.parquet(path).schema
        if _shape(found) != _shape(schema):
            raise SchemaMismatch(f"{name}: expected {schema.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Handle on one folder of raw tables.

    Accessors return lazily read DataFrames; the same object is returned on
    every call so that queries composing several operators share one scan
    plan. ``overrides`` replaces tables by given DataFrames (tests, or a job
    feeding the output of an earlier job).
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, check: bool = False, clean: frozenset[str] = frozenset()):
        self.spark = spark
        self.data_dir = data_dir
        self.check = check
        self._clean = clean
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"table {name} not given and no data folder set")
            self._frames[name] = read_raw(self.spark, self.data_dir, name, self.check)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A new handle where the named tables are replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged, self.check, self._clean - frames.keys())

    def with_clean(self, name: str, frame: DataFrame) -> "Tables":
        """A new handle where ``name`` is replaced by a table that holds no repeated rows any more."""
        return Tables(self.spark, self.data_dir, self._frames | {name: frame}, self.check, self._clean | {name})

    def once(self, name: str, *cols: str) -> DataFrame:
        """The table with exact repeated rows kept once.

        With ``cols`` (which must include the table's id) only those columns
        are kept and de-duplicated as a whole: copies agree on every column,
        so this equals de-duplicating by id, and it hash-aggregates on the
        projected columns (copies collapse before the shuffle).
        """
        key = None if name in self._clean else REPEAT_KEYS.get(name)
        df = self.raw(name)
        if not key:
            return df.select(*cols) if cols else df
        if cols:
            if key not in cols:
                raise ValueError(f"{name}: de-duplicating needs the id column {key}")
            return df.select(*cols).distinct()
        return df.dropDuplicates([key])

    # Plain accessors, one per raw table.
    categories = property(lambda self: self.raw("categories"))
    users = property(lambda self: self.raw("users"))
    courses = property(lambda self: self.raw("courses"))
    modules = property(lambda self: self.raw("modules"))
    assignments = property(lambda self: self.raw("assignments"))
    submissions = property(lambda self: self.raw("submissions"))
    certificates = property(lambda self: self.raw("certificates"))
    recommendations = property(lambda self: self.raw("recommendations"))
    forum_posts = property(lambda self: self.raw("forum_posts"))
    enrollments_all = property(lambda self: self.raw("enrollments"))
    grades_all = property(lambda self: self.raw("grades"))
    logs_all = property(lambda self: self.raw("interaction_logs"))
    # De-duplicated accessors for the three tables with repeats.
    enrollments = property(lambda self: self.once("enrollments"))
    grades = property(lambda self: self.once("grades"))
    logs = property(lambda self: self.once("interaction_logs"))


def as_tables(src, data_dir: str | None = None) -> Tables:
    """Accept either a :class:`Tables` or a ``(spark, data_dir)`` pair."""
    if isinstance(src, Tables):
        return src
    return Tables(src, data_dir)
