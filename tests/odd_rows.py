"""Edge-case rows for the tests. All data, including the corrupt bytes, is synthetic."""

import io
import zipfile
from collections.abc import Mapping
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at

SALES_HEADER = (
    "NISCode;Fictious;NameFre;NameDut;NameGer;TransactionType;ParcelNature;ParcelsNumber;"
    "PriceP25;PriceP50;PriceP75;ParcelsAreaP25;ParcelsAreaP50;ParcelsAreaP75"
)
LEASE_HEADER = (
    "NISCode;NameFre;NameDut;NameGer;RegistrationType;LessorType;TakerType;RentsNumber;"
    "RentP25;RentP50;RentP75;ChargesP25;ChargesP50;ChargesP75;"
    "TotalRentP25;TotalRentP50;TotalRentP75"
)
EDGE_CASE_TEXTS = [
    "",
    " ",
    " NA",
    "NULL",
    '"',
    'a,"b"\\',
    "two\nlines",
    "cr\r\nlf",
    "#x",
    "🚕é",
    "\t",
]
EDGE_CASE_BASE_NUMBERS = [
    "B-7",
    "B+21",
    "B-0",
    "🚕 9 ",
    "b00009 ",
    "B00001\n",
    "B" + "9" * 19,
    "B١٢",
]
EDGE_CASE_TIMESTAMPS = [
    "2019-01-15 23:59:59",
    "2019-03-10 02:30:00",
    "2019-01-15 24:00:00",
    "2019-01-15 10:00:60",
    "2019-02-29 10:00:00",
    "2019-1-15 10:00:00",
    " 2019-01-15 10:00:00",
    "2019-01-15 10:00:00.5",
    "2019-01-15T10:00:00",
    "0000-01-01 00:00:00",
    "2019-01-15",
    "NA",
    "na",
    "",
]


def build_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive of text members. The output bytes are deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text.encode(), compression)
    return buffer.getvalue()


def sales_line(code: str, price: object, nature: str = "200") -> str:
    return f"{code};0;Liège;Luik;Lüttich;VENTEIMMEUB;{nature};7;1;{price};3;4;5;6"


def lease_line(code: str, rent: object) -> str:
    return f"{code};Liège;Luik;Lüttich;ONLINE;FIRM;PERSON;9;1;{rent};3;4;5;6;7;8;9"


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the source tables, appending edge-case rows built from a base row plus overrides."""
    for name, (base_row, overrides) in _make_edge_case_rows().items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [{**base_row, **override} for override in overrides], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )


def _make_edge_case_rows() -> dict[str, tuple[dict, list[dict]]]:
    return {
        "fhv_trips": _make_fhv_trips(),
        "fhv_csv_lines": ({}, _make_csv_lines()),
        "green_trips": _make_green_trips(),
        "yellow_trips": _make_yellow_trips(),
        "taxi_zones": ({}, _make_zones()),
        "housing_transactions": _make_housing_rows(
            "Transactions", "price_p50", "parcels_number"
        ),
        "housing_leases": _make_housing_rows("Rents", "rent_p50", "rents_number"),
        "housing_archives": ({}, _make_archives()),
        "purchases": (
            {},
            [{"user_id": text, "product": text} for text in [*EDGE_CASE_TEXTS, None]],
        ),
        "topic_messages": _make_messages(),
    }


def _make_fhv_trips() -> tuple[dict, list[dict]]:
    base_row = {
        "dispatching_base_num": "B00001",
        "pickup_datetime": at("2019-03-10 02:30:00"),
        "dropoff_datetime": at("2019-03-10 03:10:00"),
        "pu_location_id": 1,
        "do_location_id": 2,
        "source_file": "fhv_tripdata_2019-03.csv.gz",
    }
    intervals = [
        ("2019-03-31 23:59:59.999999", "2019-04-01 00:10:00"),
        ("2019-04-01 00:00:00", "2019-04-01 00:00:00"),
        ("2019-11-03 00:30:00", "2019-11-03 02:30:00"),
        ("2030-01-01 00:00:00.900", "2030-01-01 00:00:01.100"),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500"),
        ("2021-06-15 23:50:00", "2021-06-16 00:10:00"),
        ("2031-01-02 00:00:00", "2031-01-01 00:00:00"),
    ]
    base_numbers = [*EDGE_CASE_TEXTS, *EDGE_CASE_BASE_NUMBERS]
    return base_row, [
        *(
            {"pickup_datetime": at(start), "dropoff_datetime": at(end)}
            for start, end in intervals * 2
        ),
        *(
            {"dispatching_base_num": number, "affiliated_base_number": number}
            for number in base_numbers
        ),
        *(
            {"pu_location_id": location_id}
            for location_id in (None, -1, 901, 902, 903, 904, 2**62)
        ),
        {**dict.fromkeys(base_row), "source_file": "fhv_tripdata_2019-03.csv.gz"},
        {"source_file": "fhv_tripdata_2019-03 (1).csv.gz"},
    ]


def _make_csv_lines() -> list[dict]:
    valid_timestamps = "2021-07-01 10:00:00,2021-07-01 11:00:00"
    location_ids = ["41.0", "41.00", "-1", " 1", "NA", "9" * 18, "9" * 19, "1e2", ""]
    files = {
        "odd.csv": [
            "base,from,to,a,b,flag,other",
            *(
                f"B1,{timestamp},{timestamp},1,2,,NA"
                for timestamp in EDGE_CASE_TIMESTAMPS
            ),
            *(
                f"B1,{valid_timestamps},{location_id},{location_id},,"
                for location_id in location_ids
            ),
            *("\t", "B1" + "," * 21_000),
            *(
                "",
                "   ",
                ",,,,,,",
                "B1",
                f'"B,1",{valid_timestamps},1,2,',
                f' "B1 ,{valid_timestamps},1,2,\\, x ,y',
            ),
        ],
        "Odd.csv": [
            "whole,wide,mixed,empty,",
            f"-1,{'9' * 19},1,",
            "2,1.5,2021-07-01 10:00:00",
        ],
        "only header.csv": ["a,b"],
    }
    rows = [
        {"file_name": name, "byte_offset": index * 700_000, "line_text": line}
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return [
        *rows,
        {
            "file_name": "headless.csv",
            "byte_offset": 9,
            "line_text": f"B1,{valid_timestamps}",
        },
    ]


def _make_green_trips() -> tuple[dict, list[dict]]:
    base_row = {
        "lpep_pickup_datetime": "2019-01-15 09:00:00",
        "lpep_dropoff_datetime": "2019-01-15 09:30:00",
        "pu_location_id": 904,
        "do_location_id": 903,
        "source_file": "green_tripdata_2019-01.csv.gz",
    }
    numeric_columns = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    timestamps = [*EDGE_CASE_TIMESTAMPS, "2019-01-15 10:00:00\n", None]
    return base_row, [
        *({"lpep_pickup_datetime": timestamp} for timestamp in timestamps),
        *({"lpep_dropoff_datetime": timestamp} for timestamp in timestamps),
        *(
            dict.fromkeys(numeric_columns, value)
            for value in (nan, -2.5, 9999.0, 9999.0)
        ),
        *({"store_and_fwd_flag": text} for text in EDGE_CASE_TEXTS),
        *({"source_file": name} for name in ("", "a/b=c: 100%+é.csv.gz", "007")),
        {"fare_amount": inf},
    ]


def _make_yellow_trips() -> tuple[dict, list[dict]]:
    base_row = {
        "tpep_pickup_datetime": at("2019-03-10 02:30:00"),
        "pu_location_id": 1,
        "do_location_id": 2,
        "source_file": "yellow_tripdata_2019-02.parquet",
    }
    return base_row, [
        *({"passenger_count": count} for count in (nan, None, 0.0, 1.5)),
        {"fare_amount": 1e30},
        {"source_file": "yellow_tripdata_2019-02.csv.gz"},
    ]


def _make_zones() -> list[dict]:
    zones = [
        (901, None, "No borough", "Boro-Boroughs boro"),
        (902, "", "", ""),
        (903, "unknown", None, None),
        (904, ' Say "Hi", all ', "Orlavik", "N/A"),
    ]
    return [
        dict(zip(("location_id", "borough", "zone_name", "service_zone"), z))
        for z in zones
    ]


def _make_housing_rows(
    suffix: str, median_column: str, count_column: str
) -> tuple[dict, list[dict]]:
    measures = ("price", "parcels_area", "rent", "charges", "total_rent")
    percentile_columns = [
        f"{name}_p{percentile}" for percentile in (25, 50, 75) for name in measures
    ]
    base_row = {
        **dict.fromkeys(
            ["fictious", "registration_type", "lessor_type", "taker_type"], "0"
        ),
        **dict.fromkeys(["name_fre", "name_dut", "name_ger"], "Oddville"),
        **dict.fromkeys([*percentile_columns, count_column], 500.0),
        "source_file": f"MunicipalityWideRealEstate{suffix}_20200331.csv",
        "nis_code": "007",
        "transaction_type": "VENTEIMMEUB",
        "parcel_nature": "200",
    }
    filename_templates = [
        "MunicipalityWideRealEstate{}_20200229.csv",
        "MunicipalityWideRealEstate{}_20190228.csv",
        "MunicipalityWideRealEstate{}_20190229.csv",
        "MunicipalityWideRealEstate{}_20220331.csv",
        "MunicipalityWideRealEstate{}_20200331.CSV",
        "MunicipalityWideRealEstate{}_20200331.csv\n",
        "municipalityWideRealEstate{}_20200331.csv",
        "OldWideRealEstateWideRealEstate{}_20200331.csv",
        "WideRealEstate{}_20200331.csv",
        "MunicipalityWideRealEstateRents_20200331.csv",
        "2020-03-31",
    ]
    overrides = [
        {},
        {median_column: 900.0},
        {median_column: nan},
        {"name_ger": None},
        {count_column: 0.0, median_column: 700.0},
        {"nis_code": "7"},
        {"nis_code": "zero", median_column: 0.0},
        {"nis_code": None},
        {"parcel_nature": "200 "},
        *({"source_file": template.format(suffix)} for template in filename_templates),
        *({"name_dut": text} for text in EDGE_CASE_TEXTS),
    ]
    indexed_overrides = [
        {**override, "source_row": 10**6 + i} for i, override in enumerate(overrides)
    ]
    return base_row, [*indexed_overrides, *indexed_overrides[:2], indexed_overrides[1]]


def _make_archives() -> list[dict]:
    sales_filename = "MunicipalityWideRealEstateTransactions_20230331.csv"
    prices = (240000, 240000, "-12.5", "<5", "12,5", "1e3", " 7", "NaN", "")
    sales_lines = [
        *(sales_line("007", price) for price in prices),
        *(
            "",
            " ",
            sales_line("NA", 1),
            sales_line(' "7', 1),
            sales_line("007", 1) + ";9",
        ),
        sales_line("007", 5, nature="201"),
    ]
    reversed_column_lines = [
        ";".join(line.split(";")[::-1])
        for line in (LEASE_HEADER, lease_line("007", 800))
    ]
    original_members = {
        sales_filename: "\n".join([SALES_HEADER, sales_line("007", 1), ""]),
        "NationalWideRealEstateTransactions_20230331.csv": f"{SALES_HEADER}\n{sales_line('0', 1)}",
    }
    corrected_members = {
        sales_filename: "\ufeff" + "\r\n".join([SALES_HEADER, *sales_lines]),
        "RegionalWideRealEstateTransactions_20230331.csv": SALES_HEADER,
        f"copies/{sales_filename}": f"{SALES_HEADER}\n{sales_line('008', 1)}",
        "copies/": "",
        "notes.txt": "Nothing to see",
    }
    corrupted_zip = build_zip(original_members, zipfile.ZIP_STORED).replace(
        b"Luik", b"Luyk"
    )
    downloads = [
        b"<html>",
        build_zip(original_members),
        build_zip(original_members),
        None,
        build_zip(corrected_members),
        corrupted_zip,
        b"",
    ]
    leases_zip = build_zip(
        {
            "MunicipalityWideRealEstateRents_20230331.csv": "\n".join(
                reversed_column_lines
            )
        }
    )
    archives = {
        "transactions_20230331_csv_NA_7.zip": downloads,
        "leases_20230331_csv_NA_7.zip": [leases_zip, leases_zip[:-9]],
        "_no members/100%.zip": [build_zip({})],
        "never arrived.zip": [None],
    }
    return [
        {
            "archive_name": name,
            "published_at": at(f"2023-05-{day:02} 00:00"),
            "zip_bytes": content,
        }
        for name, releases in archives.items()
        for day, content in enumerate(releases, start=1)
    ]


def _make_messages() -> tuple[dict, list[dict]]:
    base_row = {
        "topic": "topic_0_tutorial",
        "msg_partition": 0,
        "produced_at": at("2023-03-12 02:30:00"),
        "msg_key": b"odd user",
        "msg_value": b"lamp",
    }
    payloads = [
        None,
        b"",
        "🚕".encode() * 3,
        b"x" * 13,
        b"\xc3",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    overrides = [
        *({"msg_key": payload} for payload in payloads),
        *({"msg_value": payload} for payload in payloads),
        {"msg_partition": 1, "msg_value": b"wins the tie"},
        {"msg_partition": 2, "produced_at": None},
        {"topic": "Topic_0_tutorial"},
    ]
    indexed_overrides = [
        {**override, "msg_offset": 10**6 + i} for i, override in enumerate(overrides)
    ]
    return base_row, indexed_overrides * 2
