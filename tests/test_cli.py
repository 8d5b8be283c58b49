"""The command line lists and runs jobs; failing jobs raise instead of passing."""

import pytest

from shopstream.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "visits_by_age" in names and "stream_age_changelog" in names
    assert set(names) == set(available_jobs())


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "visits")
    assert main(["visits_by_age", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{sf001}/face_sightings.parquet").select("ageRange").distinct().count()


def test_database_errors_raise(spark, sf001):
    from shopstream.plans.logs import age_report_jdbc
    with pytest.raises(Exception):
        age_report_jdbc(spark, sf001, url="jdbc:derby:memory:missing_db;create=false",
                        driver="org.apache.derby.jdbc.EmbeddedDriver")
