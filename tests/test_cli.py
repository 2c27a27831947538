import pytest

from demandloom import cli


def test_passes_cli_options_as_job_parameters(spark, awkward_dir, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["series_view_kpis", "--data-dir", awkward_dir, "--end", "2024-01-10"])
    stdout = capsys.readouterr().out
    assert "North" in stdout and "South" not in stdout


def test_save_to_writes_full_result_and_refuses_to_overwrite(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    command = ["series_gaps", "--data-dir", awkward_dir, "--show", "1", "--save-to"]
    cli.main([*command, f"{tmp_path}/gaps"])
    assert spark.read.parquet(f"{tmp_path}/gaps").count() == 3
    with pytest.raises(Exception, match="already exists"):
        cli.main([*command, str(tmp_path)])
