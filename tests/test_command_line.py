from tests.conftest import folder
from tidecast.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(out.splitlines()) == len(available_jobs())
    assert "forecast_all_series: " in out


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_series", folder("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 10
