"""Course catalog and the listing pages built on it.

The catalog joins each course to its instructor and category and to two
independent per-course counts (distinct enrolled students, modules). The
counts are aggregated per child table before the join, so a course with
many enrollments and many modules never multiplies them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.functions.exprs import all_of, conform, count_if, is_value, key
from courselake.functions.ranking import global_position, top_n
from courselake.sources.raw import as_tables

CATALOG_COLUMNS = ("course_id bigint, course_code string, title string, level string, status string, "
                   "category_name string, instructor_name string, enrolled_students bigint, module_count bigint")


def enrolled_students_per_course(t) -> DataFrame:
    """(course_id, enrolled_students): distinct students, any enrollment status."""
    return (t.enrollments_all.groupBy("course_id")
            .agg(F.countDistinct("student_id").alias("enrolled_students")))


def modules_per_course(t) -> DataFrame:
    """(course_id, module_count): distinct modules of the course."""
    return t.modules.groupBy("course_id").agg(F.countDistinct("module_id").alias("module_count"))


def catalog_rows(src, data_dir=None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Catalog rows plus the course columns named in ``extra``."""
    t = as_tables(src, data_dir)
    instructors = t.users.select(F.col("user_id").alias("instructor_id"),
                                 F.col("full_name").alias("instructor_name"))
    categories = t.categories.select("category_id", "category_name")
    courses = t.courses.select("course_id", "course_code", "title", "level", "status", "instructor_id",
                               "category_id", *extra)
    return (courses.join(instructors, "instructor_id")
            .join(categories, "category_id", "left")
            .join(enrolled_students_per_course(t), "course_id", "left")
            .join(modules_per_course(t), "course_id", "left")
            .withColumn("enrolled_students", F.coalesce("enrolled_students", F.lit(0)))
            .withColumn("module_count", F.coalesce("module_count", F.lit(0))))


def course_catalog(src, data_dir=None) -> DataFrame:
    """One catalog row per course whose instructor exists."""
    return conform(catalog_rows(src, data_dir), CATALOG_COLUMNS)


def course_header(src, data_dir=None) -> DataFrame:
    """Catalog row plus the course description, for each course page."""
    return conform(catalog_rows(src, data_dir, extra=("description",)),
                   CATALOG_COLUMNS + ", description string")


def catalog_search(src, data_dir=None, q: str | None = "data", level: str | None = "beginner",
                   category: str | None = None, status: str | None = "Published") -> DataFrame:
    """Catalog rows matching the optional filters.

    ``q`` is a case-insensitive LIKE pattern on title or code (``%`` and
    ``_`` in it keep their wildcard meaning); ``level``, ``category`` and
    ``status`` compare ignoring case and trailing blanks. Blanks around
    an input are ignored; ``None`` or a blank input means no filter for that field.
    """
    rows = catalog_rows(src, data_dir)
    q, level, category, status = ((v or "").strip() or None for v in (q, level, category, status))
    preds = []
    if q is not None:
        pattern = f"%{q}%"
        preds.append(F.col("title").ilike(pattern) | F.col("course_code").ilike(pattern))
    if level is not None:
        preds.append(is_value("level", level))
    if category is not None:
        preds.append(is_value("category_name", category))
    if status is not None:
        preds.append(is_value("status", status))
    return conform(rows.filter(all_of(preds)), CATALOG_COLUMNS)


def catalog_categories(src, data_dir=None) -> DataFrame:
    """Distinct category names used by at least one catalog course."""
    t = as_tables(src, data_dir)
    used = (t.courses.select("category_id", "instructor_id")
            .join(t.users.select(F.col("user_id").alias("instructor_id")), "instructor_id", "left_semi")
            .select("category_id").distinct())
    return (t.categories.join(used, "category_id", "left_semi")
            .select("category_name").distinct())


def popular_courses(src, data_dir=None, top_n_rows: int = 4) -> DataFrame:
    """The most enrolled published catalog courses, ranked 1..top_n."""
    rows = catalog_rows(src, data_dir).filter(is_value("status", "Published") & (F.col("enrolled_students") > 0))
    ranked = top_n(rows, [F.desc("enrolled_students"), "course_code", "course_id"], top_n_rows)
    return conform(ranked, "course_id bigint, course_code string, title string, level string, "
                           "category_name string, instructor_name string, enrolled_students bigint, "
                           "module_count bigint, rank int")


def recommended_cards(src, data_dir=None, top_n_rows: int = 4) -> DataFrame:
    """Per student, the best live (Shown/Clicked) recommendations with catalog data."""
    from pyspark.sql import Window
    t = as_tables(src, data_dir)
    live = (t.recommendations.filter(key("status").isin("shown", "clicked"))
            .select("recommendation_id", "student_id", "course_id", "score", "reason"))
    cards = live.join(catalog_rows(t), "course_id")
    w = Window.partitionBy("student_id").orderBy(F.desc("score"), "course_code", "recommendation_id")
    ranked = cards.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n_rows)
    return conform(ranked, "recommendation_id bigint, student_id bigint, rank int, course_id bigint, "
                           "course_code string, title string, level string, category_name string, "
                           "instructor_name string, enrolled_students bigint, module_count bigint, "
                           "score decimal(5,4), reason string")


def courses_brief(src, data_dir=None) -> DataFrame:
    """All courses with their position by course code (then id)."""
    t = as_tables(src, data_dir)
    courses = t.courses.select("course_id", "course_code", "title", "status")
    return conform(global_position(courses, ["course_code", "course_id"]),
                   "course_id bigint, course_code string, title string, status string, position int")


def course_outline(src, data_dir=None) -> DataFrame:
    """Per course, its modules in order, each with its materials in order."""
    t = as_tables(src, data_dir)
    material = F.transform(
        F.array_sort(F.transform("materials", lambda m: F.struct(
            m["order_index"].alias("k1"), m["material_id"].alias("k2"),
            m["material_id"].alias("material_id"), m["title"].alias("title"),
            m["material_type"].alias("material_type"), m["content_url"].alias("content_url"),
            m["order_index"].alias("order_index")))),
        lambda m: F.struct(m["material_id"].alias("material_id"), m["title"].alias("title"),
                           m["material_type"].alias("material_type"), m["content_url"].alias("content_url"),
                           m["order_index"].alias("order_index")))
    modules = t.modules.select(
        "course_id",
        F.struct(F.col("order_index").alias("k1"), F.col("module_id").alias("k2"),
                 "module_id", "title", "order_index", material.alias("materials")).alias("m"))
    # A course holds a handful of modules, so the per-course list stays small.
    per_course = modules.groupBy("course_id").agg(F.array_sort(F.collect_list("m")).alias("ms"))
    outline = F.transform(F.coalesce("ms", F.array()), lambda m: F.struct(
        m["module_id"].alias("module_id"), m["title"].alias("title"),
        m["order_index"].alias("order_index"), m["materials"].alias("materials")))
    out = t.courses.select("course_id").join(per_course, "course_id", "left").select("course_id",
                                                                                     outline.alias("modules"))
    return conform(out, "course_id bigint, modules array<struct<module_id:bigint,title:string,"
                        "order_index:int,materials:array<struct<material_id:bigint,title:string,"
                        "material_type:string,content_url:string,order_index:int>>>>")


def enrollment_counts(t) -> DataFrame:
    """(course_id, enrollments, completed) over enrollments rows, repeats once."""
    return (t.once("enrollments", "enrollment_id", "course_id", "status").groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("enrollments"), count_if(is_value("status", "Completed")).alias("completed")))


def top_courses(src, data_dir=None, top_n_rows: int = 8) -> DataFrame:
    """Courses (merged by code, title and instructor name) with the most enrollments."""
    t = as_tables(src, data_dir)
    courses = (t.courses.select("course_id", "course_code", "title", "instructor_id")
               .join(t.users.select(F.col("user_id").alias("instructor_id"),
                                    F.col("full_name").alias("instructor")), "instructor_id"))
    per_group = (courses.join(enrollment_counts(t), "course_id", "left")
                 .groupBy("course_code", "title", "instructor")
                 .agg(F.coalesce(F.sum("enrollments"), F.lit(0)).alias("enrollments"),
                      F.coalesce(F.sum("completed"), F.lit(0)).alias("completed")))
    ranked = top_n(per_group, [F.desc("enrollments"), "course_code", "title", "instructor"], top_n_rows)
    return conform(ranked, "rank int, course_code string, title string, instructor string, "
                           "enrollments bigint, completed bigint")


def instructor_courses(src, data_dir=None) -> DataFrame:
    """Every course with enrollments, completions and assignment count."""
    t = as_tables(src, data_dir)
    assignments = t.assignments.groupBy("course_id").agg(F.count(F.lit(1)).alias("assignments"))
    out = (t.courses.select("course_id", "instructor_id", "course_code", "title", "status")
           .join(enrollment_counts(t), "course_id", "left")
           .join(assignments, "course_id", "left")
           .fillna(0, ["enrollments", "completed", "assignments"]))
    return conform(out, "course_id bigint, instructor_id bigint, course_code string, title string, status string, "
                        "enrollments bigint, completed bigint, assignments bigint")


def users_ordered(src, data_dir=None) -> DataFrame:
    """Users listed students first, then instructors, admins, others; each by name."""
    t = as_tables(src, data_dir)
    group = (F.when(is_value("role", "Student"), 1).when(is_value("role", "Instructor"), 2)
             .when(is_value("role", "Admin"), 3).otherwise(4))
    users = t.users.select("user_id", "full_name", "role", "username", "email", group.alias("role_group"))
    return conform(global_position(users, ["role_group", "full_name", "user_id"]),
                   "user_id bigint, full_name string, role string, username string, email string, position int")


def users_by_role(src, data_dir=None) -> DataFrame:
    """Number of users per role, roles compared ignoring case and trailing blanks."""
    t = as_tables(src, data_dir)
    return conform(t.users.groupBy(key("role").alias("role")).agg(F.count(F.lit(1)).alias("total")),
                   "role string, total bigint")


def admin_overview(src, data_dir=None) -> DataFrame:
    """One row of platform counts.

    Each table gives its counts as (name, value) rows from one aggregate;
    the rows are pivoted into the single overview row.
    """
    t = as_tables(src, data_dir)

    def long_form(df: DataFrame, **counts) -> DataFrame:
        agg = df.agg(*[c.alias(k) for k, c in counts.items()])
        pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).cast("bigint").alias("v")) for k in counts])
        return agg.select(F.inline(pairs))

    parts = [
        long_form(t.users, students=count_if(is_value("role", "Student")),
                  instructors=count_if(is_value("role", "Instructor")), admins=count_if(is_value("role", "Admin"))),
        long_form(t.courses, courses=F.count(F.lit(1)), published=count_if(is_value("status", "Published"))),
        long_form(t.once("enrollments", "enrollment_id"), enrollments=F.count(F.lit(1))),
        long_form(t.submissions, submissions=F.count(F.lit(1))),
        long_form(t.certificates, certificates=F.count(F.lit(1))),
    ]
    names = ["students", "instructors", "admins", "courses", "published", "enrollments", "submissions",
             "certificates"]
    out = reduce(DataFrame.unionByName, parts).groupBy().pivot("k", names).agg(F.first("v"))
    return conform(out.fillna(0), ", ".join(f"{n} bigint" for n in names))
