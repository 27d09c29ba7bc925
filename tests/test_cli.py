"""The command line computes and stores a report."""

from marketlens.__main__ import main
from marketlens.sources import store
from tests.conftest import data_dir


def test_report_to_a_stored_table(spark, scratch, capsys):
    main(["--master", "local[2]", "report", "sales_totals", "--tables", data_dir("sf0.001"),
          "--output", scratch])
    assert "1 rows" in capsys.readouterr().out
    assert store.read_table(spark, scratch).columns == ["total_items_sold", "total_revenue"]


def test_stream_until_caught_up(spark, scratch):
    from marketlens.sources.tables import load_marketplace
    load_marketplace(spark, data_dir("sf0.001")).order_headers.write.parquet(f"{scratch}/landing")
    main(["--master", "local[2]", "stream", "orders_by_status", "--source", f"{scratch}/landing",
          "--stored", f"{scratch}/stored", "--checkpoint", f"{scratch}/checkpoint",
          "--until-caught-up"])
    assert store.read_table(spark, f"{scratch}/stored").count() > 0
