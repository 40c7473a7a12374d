from cartwheel import cli
from cartwheel.sources.storage import new_table_path


def test_cli_lists_and_runs_a_job(spark, small_dir, capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "best_sellers" in listed and "event_dates" not in listed and len(listed) >= 55
    out = new_table_path(spark, "cli-test")
    assert cli.main(["average_ticket", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == 1
