"""The command line runs a named report and writes it to a new folder."""

import os


def test_cli_writes_report(spark, sf0001, tmp_path):
    from tripscope.__main__ import main
    out = os.path.join(str(tmp_path), "per_weekday")
    assert main(["ntrips_per_weekday", sf0001, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["period", "weekday_index", "weekday", "trips"] and back.count() > 0


def test_cli_passes_settings_on(spark, sf0001, tmp_path):
    from tripscope.__main__ import main
    out = os.path.join(str(tmp_path), "users")
    assert main(["users_by_labeling_rate", sf0001, "--out", out, "--set", 'excluded_programs=["stage", "harbor"]']) == 0
    programs = {r.program for r in spark.read.parquet(out).collect()}
    assert programs and not programs & {"stage", "harbor"}
