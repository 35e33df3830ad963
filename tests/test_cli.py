"""The command line loads a warehouse and runs a report over it."""

from starhouse.__main__ import main
from tests.fixture_tables import write_sources


def test_load_then_report(spark, tmp_dir, capsys):
    sources = write_sources(spark, f"{tmp_dir}/sources")
    main(["load", "--sources", sources, "--warehouse", f"{tmp_dir}/wh"])
    assert "Transactions_Fact: 6 rows written, 6 stored" in capsys.readouterr().out
    main(["report", "--sources", sources, "--warehouse", f"{tmp_dir}/wh", "--name", "top_weekend_products"])
    out = capsys.readouterr().out
    assert "Drone" in out and "1599" in out and "Cable" in out
