"""Tests for housing job outputs and rerun behavior."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from kerbstone.plans.housing.datasets import SALES, Selection, get_expected_archives
from kerbstone.schemas import ARCHIVE_RELEASES, DOUBLE
from tests.odd_rows import LEASE_HEADER, SALES_HEADER, lease_line, sales_line, build_zip
from tests.support import (
    assert_rows_equal,
    at,
    parse_date,
    create_df,
)


def make_release(kind, date, territory, publish_day, **medians):
    """Build a release with one ``territory`` row per level in ``medians``; corrupt if there are none."""
    header, build_line = (
        (SALES_HEADER, sales_line) if kind is SALES else (LEASE_HEADER, lease_line)
    )
    members = {
        f"{kind.dataset(level)}_{date}.csv": f"{header}\n{build_line(territory, median)}\n"
        for level, median in medians.items()
    }
    archive_name = f"{kind.name}_{date}_csv_NA_{territory}.zip"
    return (
        archive_name,
        at(f"2023-01-{publish_day:02}"),
        build_zip(members) if members else b"cut off",
    )


def create_parsed_lines_df(spark, kind, lines):
    """Create a DataFrame from ``(level, date, source_row, nis_code, median, deals)`` plus defaults."""
    defaults = {
        field.name: 1.0 if field.dataType == DOUBLE else "x" for field in kind.columns
    }
    defaults |= {"transaction_type": "VENTEIMMEUB", "parcel_nature": "200"}
    column_names = ["source_file", "source_row", "nis_code", kind.median, kind.deals]
    rows = (
        [f"{kind.dataset(level)}_{date}.csv", *rest] for level, date, *rest in lines
    )
    return create_df(
        spark, kind.columns, [defaults | dict(zip(column_names, row)) for row in rows]
    )


def test_expected_archives_match_selection(spark):
    archives_df = get_expected_archives(
        spark, Selection(["leases"], None, [2016], [6, 7, 12])
    )
    assert_rows_equal(
        archives_df,
        [(f"leases_{date}_csv_NA_01000.zip",) for date in (20160630, 20161231)],
    )
    with pytest.raises(ValueError, match="rentals"):
        Selection(["rentals"])
