"""Tests comparing the housing archive jobs with a pure Python reference implementation."""

import io
import re
import zipfile
from collections import defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from kerbstone.plans.housing import queries
from kerbstone.schemas import ARCHIVE_RELEASES
from tests.support import assert_rows_equal, at, parse_date

MEMBER_NAME_PATTERN = re.compile(
    r"(([A-Za-z]+)WideRealEstate(Transactions|Rents))_(\d{4})(\d\d)(\d\d)\.csv"
)


def unzip(content):
    """Return a mapping of member names to decoded text, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = [name for name in archive.namelist() if not name.endswith("/")]
            return {name: archive.read(name).decode() for name in names}
    except zipfile.BadZipFile:
        return None


def split_header_and_lines(text):
    header, *lines = re.split("\r?\n", text.removeprefix("\ufeff"))
    return header.split(";"), [line for line in lines if line]


def read_releases(data_dir):
    table = pq.read_table(f"{data_dir}/housing_archives.parquet").sort_by(
        "published_at"
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def get_current_releases(releases):
    extracted = (
        (name, published_at, unzip(content)) for name, published_at, content in releases
    )
    return {
        name: (published_at, members)
        for name, published_at, members in extracted
        if members is not None
    }


def classify_line(header, values):
    measures = [
        value
        for column, value in zip(header, values)
        if re.search(r"(Number|P\d\d)$", column)
    ]
    if len(values) != len(header):
        return "field_count"
    if {"", "NA", "N/A", "NaN", "null", "NULL"} & set(values):
        return "missing_field"
    return (
        "kept"
        if all(re.fullmatch(r"-?\d+(\.\d+)?", text) for text in measures)
        else "bad_figure"
    )


def validate_lines(releases):
    for archive, (_, members) in get_current_releases(releases).items():
        for name_match in filter(None, map(MEMBER_NAME_PATTERN.fullmatch, members)):
            header, lines = split_header_and_lines(members[name_match[0]])
            date = parse_date("-".join(name_match.groups()[3:]))
            for row_index, values in enumerate(line.split(";") for line in lines):
                yield classify_line(
                    header, values
                ), archive, name_match, date, row_index, dict(zip(header, values))


def get_valid_lines(releases):
    return [line for status, *line in validate_lines(releases) if status == "kept"]


def parse_deals_and_median(record):
    keys = (
        ("ParcelsNumber", "PriceP50")
        if "PriceP50" in record
        else ("RentsNumber", "RentP50")
    )
    return [float(record[key]) for key in keys]


@pytest.fixture(scope="module")
def releases(odd_tables):
    return read_releases(odd_tables)


def expected_ratios(releases):
    groups = defaultdict(lambda: defaultdict(list))
    for _, name_match, date, _, record in get_valid_lines(releases):
        sale_category = record.get("ParcelNature"), record.get("TransactionType")
        if name_match[3] == "Rents" or sale_category == ("200", "VENTEIMMEUB"):
            groups[name_match[2], record["NISCode"], date][name_match[3]].append(
                parse_deals_and_median(record)
            )
    expected = []
    for key, measures_by_kind in groups.items():
        if len(measures_by_kind) == 2:
            (leases, rents), (parcels, prices) = zip(*measures_by_kind["Rents"]), zip(
                *measures_by_kind["Transactions"]
            )
            ratio = fmean(prices) / fmean(rents) if fmean(rents) else None
            expected.append(
                (*key, fmean(rents), sum(leases), fmean(prices), sum(parcels), ratio)
            )
    assert expected
    return expected


def test_release_upsert_logs_actions_and_row_counts(spark, odd_tables, releases):
    stored_releases, expected = {}, []
    for archive, published_at, content in releases:
        previous_content, count_before = stored_releases.get(archive, (None, 0))
        members = unzip(content)
        if members is None:
            expected.append(
                (archive, published_at, "rejected", count_before, count_before)
            )
            continue
        texts = [
            text
            for name, text in members.items()
            if MEMBER_NAME_PATTERN.fullmatch(name)
        ]
        count_after = sum(len(split_header_and_lines(text)[1]) for text in texts)
        action = {None: "inserted", content: "unchanged"}.get(
            previous_content, "replaced"
        )
        expected.append((archive, published_at, action, count_before, count_after))
        stored_releases[archive] = content, count_after
    assert_rows_equal(queries.release_upsert(spark, odd_tables), expected)
