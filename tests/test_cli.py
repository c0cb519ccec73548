"""The command line: job names and arguments."""

import pytest

from pitwall.__main__ import parse
from pitwall.jobs import JOBS, SEASON_JOBS


def test_every_job_is_callable():
    assert len(JOBS) >= 60
    assert all(callable(f) for f in JOBS.values())
    assert SEASON_JOBS <= set(JOBS)


def test_arguments():
    a = parse(["refresh_season", "/data/landing", "--year", "2023", "--out", "/data/out"])
    assert (a.job, a.landing, a.year, a.out) == ("refresh_season", "/data/landing", 2023, "/data/out")
    with pytest.raises(SystemExit):
        parse(["no_such_job", "/data/landing"])


def test_runs_a_job(spark, small_dir, tmp_path):
    from pitwall.__main__ import main
    out = str(tmp_path / "curve")
    main(["degradation_curve", small_dir, "--out", out])
    assert spark.read.parquet(out).count() > 0
