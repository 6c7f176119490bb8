import os

from courselake.cli import QUERIES, WRITING_JOBS, main


def test_query_command_writes_the_result(spark, data_root, scratch, capsys):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "roles")
    assert main(["query", "users_by_role", "--data", data, "--out", out]) == 0
    assert spark.read.parquet(out).count() == QUERIES["users_by_role"](spark, data).count()
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "report_course_completion" in names and "rebuild" in names
    assert len(names) == len(QUERIES) + len(WRITING_JOBS)


def test_writing_job_command_writes_summary(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "validation")
    assert main(["validate", "--data", data, "--out", out]) == 0
    assert spark.read.parquet(out + "_summary").count() == 86
