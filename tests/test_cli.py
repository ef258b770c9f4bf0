"""Test the CLI, from source file ingestion to the restated report."""

from datetime import date
from decimal import Decimal

import pytest

from takerate import cli
from takerate.plans.commission import category_rate, flat_rate
from takerate.plans.corrections.upsert import merged_table
from takerate.plans.quality.raw_zone import export_source_files
from takerate.sources.metadata import read_metadata
from takerate.sources.tables import folder_tables
from tests.marketplace import BEFORE_DST_CHANGE
from tests.support import collect_sorted_rows


def test_load_close_and_restate_month_end_to_end(
    spark, warehouse, source, basic_dir, tmp_path, capsys
):
    def run_cli(*args):
        return cli.main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.location,
                "--prefix",
                warehouse.prefix,
            ]
        )

    def read_commissions():
        return dict(
            collect_sorted_rows(
                category_rate.report_table(warehouse).read(),
                "id_parceiro",
                category_rate.COMMISSION,
            )
        )

    export_source_files(
        folder_tables(spark, basic_dir), read_metadata(), str(tmp_path / "files")
    )
    assert run_cli("load", "--source-dir", tmp_path / "files") == 1
    assert run_cli("load", "--source-dir", tmp_path / "files", "--lenient") == 0

    run_cli("close", "--month", "2021-01", "--last-stage", "orders")
    assert not category_rate.commission_table(warehouse).exists()
    run_cli("close", "--month", "2021-01", "--first-stage", "commission")
    assert read_commissions() == {10: Decimal("2.00"), 11: Decimal("0.80")}
    run_cli("close-flat-rate")
    assert flat_rate.report_table(warehouse).read().count() == 2

    run_cli("probe", 3)
    run_cli("describe")
    run_cli(
        "sql",
        f"SELECT sum(order_commission) FROM {warehouse.prefix}curated.orders_commission",
    )
    cli.main(["query", "inactive_partners", "--data-dir", f"{warehouse.location}/raw"])
    stdout = capsys.readouterr().out
    assert all(
        part in stdout
        for part in ("3411", "partners_commissions_by_month", "2.80", "Nunca Vendeu")
    )

    delivery_df = source(
        "pedido_remessa",
        [(1, 1, BEFORE_DST_CHANGE, "file.csv", 1, "3|2021-01-05|11|2|1|20")],
    )
    delivery_df.write.parquet(str(tmp_path / "delivery"))
    run_cli("correct", "--by", "key", "--deliveries", tmp_path / "delivery")
    assert merged_table(warehouse).read().filter("nr_remessa = 1").count() == 1
    run_cli("restate", "--deliveries", tmp_path / "delivery")
    assert read_commissions() == {11: Decimal("1.20")}
    run_cli("close", "--month", "2021-01", "--deliveries", tmp_path / "delivery")
    assert read_commissions() == {11: Decimal("1.20")}
    assert collect_sorted_rows(
        category_rate.orders_table(warehouse).read(), "order_unique_id"
    ) == [("3|11",)]

    run_cli(
        "stream",
        "commission",
        "--inbox",
        tmp_path / "files" / "pedido.csv",
        "--format",
        "csv",
    )
    assert "0.80" in capsys.readouterr().out.split("partner_commission_with_bonus")[-1]


def test_query_accepts_parameters_and_writes_output(spark, basic_dir, tmp_path):
    output_path = str(tmp_path / "bands")
    cli.main(
        [
            "query",
            "order_value_bands",
            "--data-dir",
            basic_dir,
            "--set",
            "limits=[15]",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "band", "n_rows") == [
        (0, 3),
        (1, 2),
    ]


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "monthly_commission_documented: The main report" in capsys.readouterr().out


def test_validates_month_before_running():
    assert cli.period("previous").last < f"{date.today():%Y-%m}"
    with pytest.raises(SystemExit):
        cli.main(["close", "--warehouse", "unused", "--month", "2021-13"])
