"""Test helpers for writing small synthetic trip and zone CSV files."""

import csv
import gzip
from pathlib import Path

from kerbstone.plans.trips.services import GREEN, TripService


def make_green_trip(pickup: str = "2019-01-01 10:00:00", **overrides: object) -> dict:
    defaults = {
        "pu_location_id": 1,
        "do_location_id": 2,
        "passenger_count": 1,
        "total_amount": 9.5,
    }
    return {
        GREEN.pickup: pickup,
        GREEN.dropoff: "2019-03-31 12:00:00",
        **defaults,
        **overrides,
    }


def write_monthly_trips(
    output_dir: Path, service: TripService, month: int, trips: list[dict]
) -> str:
    output_dir.mkdir(exist_ok=True)
    path = output_dir / f"{service.dataset_key(2019, month)}.csv.gz"
    with gzip.open(path, "wt", newline="") as file:
        writer = csv.DictWriter(file, service.columns.names)
        writer.writeheader()
        writer.writerows(trips)
    return str(path)


def write_zones(output_dir: Path, second_zone: str = "Hill") -> str:
    path = output_dir / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,"West","Docks, East","Boro Zone"\n'
        f'2,"West","{second_zone}",\n'
        '3,"Unknown","NA","N/A"\n'
    )
    return str(path)
