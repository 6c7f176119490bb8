"""courselake: analytics for an online-learning platform, written as Spark plans.

The package reads the platform's raw exports (users, courses, modules,
assignments, enrollments, submissions, grades, certificates,
recommendations, forum posts and interaction logs) and offers reports,
integrity rules, batch jobs and streaming jobs over them.

Layout:

* ``sources``    declared raw schemas, the :class:`Tables` handle, entity loading
* ``functions``  column expressions shared by every query (exact rounding, text keys)
* ``operators``  read-only queries: catalog, progress, reports, rules, forum, usage
* ``plans``      batch jobs that change tables, entity load / validation, nightly rebuild
* ``streaming``  Structured Streaming jobs over the log, submission and enrollment feeds
"""

from courselake.sources.raw import Tables, as_tables

__all__ = ["Tables", "as_tables"]
