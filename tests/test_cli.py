import pytest

from kerbstone.cli import main
from kerbstone.plans.trips.services import FHV
from kerbstone.schemas import PURCHASES
from kerbstone.workspace import generate_unique_name
from tests.odd_rows import LEASE_HEADER, SALES_HEADER, lease_line, sales_line, build_zip
from tests.support import create_df, collect_sorted_rows
from tests.trip_files import write_monthly_trips, write_zones


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_housing_pipeline_end_to_end(run, spark, tmp_path):
    datasets = {
        "transactions": ("Transactions", f"{SALES_HEADER}\n{sales_line('1', 1000)}"),
        "leases": ("Rents", f"{LEASE_HEADER}\n{lease_line('1', 10)}"),
    }
    for dataset, (suffix, csv_text) in datasets.items():
        zip_bytes = build_zip(
            {f"MunicipalityWideRealEstate{suffix}_20200331.csv": csv_text}
        )
        (tmp_path / f"{dataset}_20200331_csv_NA_01000.zip").write_bytes(zip_bytes)
    # Simulate a download that returns an HTML error page instead of an archive.
    (tmp_path / "leases_20200630_csv_NA_01000.zip").write_bytes(b"<html>")

    download_command = (
        "housing-download --address @ --archives @/zips --years 2020 --months 3"
    )
    assert run(download_command) == 0
    assert run(f"{download_command} 6") == 1
    database = generate_unique_name("test")
    assert (
        run(
            f"housing-run --archives @/zips --lake @/l --warehouse @/w --database {database}"
        )
        == 0
    )
    ratios_df = spark.table(f"{database}_ratios.MunicipalityWideRealEstate")
    assert collect_sorted_rows(ratios_df, "price_to_rent_ratio") == [(100,)]
    assert (
        run(
            f"housing-report --warehouse @/w --database {database} --report trend --areas 1"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.table(f"{database}.housing_trend"), "mean_price", "mean_rent"
    ) == [(1000, 10)]

    corrected_csv = f"{LEASE_HEADER}\n{lease_line('1', 20)}"
    zip_bytes = build_zip(
        {"MunicipalityWideRealEstateRents_20200331.csv": corrected_csv}
    )
    (tmp_path / "84_20200331_csv_NA_01000.zip").write_bytes(zip_bytes)
    update_command = (
        download_command.replace("download", "update") + " --refresh --prefix leases 84"
    )
    assert (
        run(f"{update_command} --lake @/l --warehouse @/w --database {database}") == 0
    )
    ratios_df = spark.table(f"{database}_ratios.MunicipalityWideRealEstate")
    assert collect_sorted_rows(ratios_df, "price_to_rent_ratio") == [(50,)]


def test_malformed_csv_lines_are_quarantined(run, spark, tmp_path):
    (tmp_path / "july.csv").write_text("header\n,,,,,,\nB1,cut\n")
    assert run("check-csv --source @/july.csv --quarantine @/bad") == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/bad")
    assert collect_sorted_rows(quarantine_df) == [
        ("july.csv", 14, "too_few_fields", "B1,cut")
    ]


def test_failed_model_check_returns_nonzero_exit_code(run, spark, tmp_path):
    write_monthly_trips(
        tmp_path / "fhv", FHV, 1, [{"pu_location_id": 1, "do_location_id": 2}]
    )
    common_args = "--lake @/lake --service fhv --year 2019"
    assert (
        run(f"trips-download --address @ --downloads @/csv {common_args} --months 1 2")
        == 1
    )
    assert run(f"trips-to-lake --source @/csv {common_args}") == 0
    database = generate_unique_name("test")
    input_args = f"--source @/lake/fhv --zones {write_zones(tmp_path)}"
    assert run(f"build-models {input_args} --warehouse @/w --database {database}") == 1
    assert spark.table(f"{database}.fact_trips").count() == 1


def test_consumer_prints_published_purchases(run, spark, tmp_path, capsys):
    create_df(spark, PURCHASES, [("ada", "lamp")]).write.parquet(
        f"{tmp_path}/purchases"
    )
    assert run("publish --source @/purchases --topic-folder @/topics") == 0
    assert run("consume --output @/consumer --topic-folder @/topics") == 0
    assert "key = ada          value = lamp" in capsys.readouterr().out
