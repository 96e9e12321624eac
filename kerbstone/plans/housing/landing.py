"""A landing table that upserts housing archives as new releases are published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    concat_ws,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.ordering import SlicedGroups
from kerbstone.plans.housing.datasets import parse_archive_period, is_dataset_file
from kerbstone.plans.housing.inventory import dataset_members
from kerbstone.schemas import LONG, STRING, TIMESTAMP_NTZ, schema
from kerbstone.sources.archives import (
    RELEASE_KEY,
    block_lines,
    inspect_releases,
    pick_releases,
    read_blocks,
)
from kerbstone.sources.lake import PartitionedDataset
from kerbstone.sources.ledger import Ledger
from kerbstone.workspace import checkpoint_dataframe

LANDED_LINES_SCHEMA = schema(
    archive_name=STRING, member_name=STRING, source_row=LONG, line_text=STRING
)
RELEASE_LOG_SCHEMA = schema(
    archive_name=STRING,
    published_at=TIMESTAMP_NTZ,
    action=STRING,
    lines_before=LONG,
    lines_after=LONG,
    sha256=STRING,
)


class LandingTable:
    """The raw lines of each archive's latest valid release, with a log of every release applied.

    The table is partitioned by ``shelf``, which combines the archive's kind, its quarter and a
    hash bucket of its name. A new quarter only adds partitions, and a corrected archive rewrites
    only its own partition. Choose ``buckets_per_period`` to keep each partition at a few
    gigabytes, and never change it for an existing table.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets_per_period: int = 4
    ) -> None:
        self.lines = PartitionedDataset(
            spark, f"{path}/lines", schema(LANDED_LINES_SCHEMA, shelf=STRING), ["shelf"]
        )
        self._log = Ledger(spark, f"{path}/log", RELEASE_LOG_SCHEMA, RELEASE_KEY)
        self._shelves_per_period = buckets_per_period

    def log(self) -> DataFrame:
        """Return each release with its ``action`` and its archive's line counts before and after."""
        return self._log.finished().drop("sha256")

    def apply(self, releases: DataFrame) -> None:
        """Apply the releases that are not logged yet, in ``published_at`` order.

        A release is ``rejected`` if it is not a valid ZIP, ``inserted`` if it is the archive's
        first valid release, ``unchanged`` if its checksum matches the previous valid release, and
        ``replaced`` otherwise. Only the final state is stored, so an archive is extracted once
        regardless of how many releases are pending.
        """
        pending_releases = pick_releases(
            releases, self._log.pending(releases.select(RELEASE_KEY))
        )
        if pending_releases is None:
            return
        new_releases = checkpoint_dataframe(inspect_releases(pending_releases, ".csv"))
        history = checkpoint_dataframe(self._decide(new_releases))
        upserts = checkpoint_dataframe(
            new_releases.join(
                _get_releases_to_upsert(history), RELEASE_KEY, "left_semi"
            )
        )
        self._replace_archives(releases, upserts)
        self._log.record(history.filter("is_new"))

    def _decide(self, new_releases: DataFrame) -> DataFrame:
        """Build log rows with the action and line counts for both logged and new releases."""
        dataset_files = F.filter(
            "members", lambda member: is_dataset_file(member.member_name)
        )
        line_count = aggregate(
            dataset_files,
            lit(0).cast(LONG),
            lambda acc, member: acc + member.data_lines,
        )
        common_cols = [*RELEASE_KEY, "sha256"]
        history = new_releases.select(
            *common_cols, line_count.alias("lines"), lit(True).alias("is_new")
        ).union(self._log.finished().select(*common_cols, "lines_after", lit(False)))
        is_valid = col("sha256").isNotNull()
        history = SlicedGroups(
            history, ["archive_name"], ["published_at"]
        ).with_max_before(
            when(is_valid, struct("published_at", "sha256", "lines")), "previous"
        )
        action = (
            when(~is_valid, "rejected")
            .when(col("previous").isNull(), "inserted")
            .when(col("previous.sha256") == col("sha256"), "unchanged")
            .otherwise("replaced")
        )
        lines_before = coalesce("previous.lines", lit(0))
        lines_after = when(is_valid, col("lines")).otherwise(lines_before)
        log_cols = {
            "action": action,
            "lines_before": lines_before,
            "lines_after": lines_after,
        }
        return history.withColumns(log_cols).select(*RELEASE_LOG_SCHEMA.names, "is_new")

    def _replace_archives(self, releases: DataFrame, upserts: DataFrame) -> None:
        partition_key = self._shelf()
        blocks = read_blocks(
            releases, dataset_members(upserts), partition_key
        ).withColumn("shelf", partition_key)
        new_lines = block_lines(blocks).select(self.lines.columns.names)
        changed_archives = broadcast_if_small(upserts.select("archive_name"))

        def upsert_lines(existing_lines: DataFrame) -> DataFrame:
            return existing_lines.join(
                changed_archives, "archive_name", "left_anti"
            ).unionByName(new_lines)

        self.lines.rewrite(upserts.withColumn("shelf", partition_key), upsert_lines)

    def _shelf(self) -> Column:
        archive_name = col("archive_name")
        bucket = pmod(xxhash64(archive_name), lit(self._shelves_per_period))
        return concat_ws("_", *parse_archive_period(archive_name).values(), bucket)


def _get_releases_to_upsert(history: DataFrame) -> DataFrame:
    """Return the key of each changed archive's latest valid release, if that release is new."""
    archives = (
        history.filter(col("action") != "rejected")
        .groupBy("archive_name")
        .agg(
            F.max("published_at").alias("published_at"),
            max_by("is_new", "published_at").alias("latest_is_new"),
            bool_or(col("is_new") & (col("action") != "unchanged")).alias(
                "has_changed"
            ),
        )
    )
    return archives.filter(col("latest_is_new") & col("has_changed")).select(
        RELEASE_KEY
    )
