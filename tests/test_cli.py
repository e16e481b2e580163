from cohortmart import cli
from cohortmart.session import new_work_dir
from cohortmart.sources.warehouse import Warehouse


def test_backfill_command_resumes(spark, sf001, capsys):
    wh_dir = new_work_dir(spark, "cli")
    args = ["backfill", "--landed", sf001, "--seed", sf001, "--warehouse", wh_dir,
            "--source-date", "2025-01-07", "--window", "14", "--shift", "0"]
    cli.main(args)
    first = capsys.readouterr().out
    assert "2024-12-24" in first and "2024-12-31" in first
    rows = Warehouse(spark, wh_dir).table("fact_campaign_performance").count()
    cli.main(args)  # a rerun finds both periods committed and changes nothing
    assert capsys.readouterr().out == first
    assert Warehouse(spark, wh_dir).table("fact_campaign_performance").count() == rows
    cli.main(["report", "--warehouse", wh_dir])
    assert "campaign_name" in capsys.readouterr().out
