"""The municipal price-to-rent table, updated incrementally by quarter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbstone.operators.ordering import range_partition_and_sort
from kerbstone.plans.housing.datasets import (
    DATASET_KINDS,
    LEASES,
    MUNICIPALITY,
    SALES,
    DatasetKind,
    add_file_metadata,
)
from kerbstone.plans.housing.lines import filter_municipal_lines, filter_usable_lines
from kerbstone.plans.housing.ratios import municipal_price_to_rent
from kerbstone.schemas import DATE, DOUBLE, INT, LONG, STRING, schema
from kerbstone.sources.lake import PartitionedDataset
from kerbstone.sources.ledger import Ledger

RATIOS_SCHEMA = schema(
    nis_code=STRING,
    quarter_end=DATE,
    price_p50=DOUBLE,
    rent_p50=DOUBLE,
    price_to_rent_ratio=DOUBLE,
    written_in_run=INT,
)
PROCESSED_FILES_SCHEMA = schema(kind=STRING, source_file=STRING, version=LONG)


class MunicipalRatioTable:
    """Price-to-rent ratios partitioned by quarter, with a ledger of processed source files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.dataset = PartitionedDataset(spark, path, RATIOS_SCHEMA, ["quarter_end"])
        self._processed = Ledger(
            spark, f"{path}/_processed", PROCESSED_FILES_SCHEMA, ["kind", "source_file"]
        )

    def update(self, sales: DataFrame, leases: DataFrame, run_id: int) -> int:
        """Recompute quarters with new files in the parsed lines and return the number of quarters.

        A file also counts as new when its row count has grown, such as after a partial load.
        Other partitions are left untouched, and nothing is written if there are no new files.
        """
        available_files = _get_file_versions(sales, SALES).union(
            _get_file_versions(leases, LEASES)
        )
        new_files = self._processed.pending(available_files).collect()
        if not new_files:
            return 0
        # Filter on file names rather than dates so the scan can skip other quarters' row groups.
        suffixes = {file.source_file.partition("_")[2] for file in new_files}
        file_names = [
            f"{kind.dataset(MUNICIPALITY)}_{suffix}"
            for kind in DATASET_KINDS
            for suffix in suffixes
        ]
        is_affected = col("source_file").isin(file_names)
        ratios = municipal_price_to_rent(
            filter_usable_lines(sales.filter(is_affected), SALES),
            filter_usable_lines(leases.filter(is_affected), LEASES),
        )
        rows = range_partition_and_sort(
            ratios.withColumn("written_in_run", lit(run_id)),
            ["quarter_end", "nis_code"],
        )
        self.dataset.replace_partitions(
            rows, [(file.quarter_end,) for file in new_files]
        )
        self._processed.record_rows(new_files)
        return len(suffixes)


def _get_file_versions(lines: DataFrame, kind: DatasetKind) -> DataFrame:
    row_counts = lines.groupBy("source_file").agg(count("*").alias("version"))
    return filter_municipal_lines(add_file_metadata(row_counts)).withColumn(
        "kind", lit(kind.name)
    )
