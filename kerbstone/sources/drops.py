"""A landing zone for named CSV deliveries, with columns matched by header name."""

import codecs
import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    isnull,
    lit,
    raise_error,
    replace,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructField, StructType

from kerbstone.functions.evaluation import evaluate_once
from kerbstone.functions.text import is_blank, matches, percent_decode, source_file_name
from kerbstone.operators.cleaning import cast_columns
from kerbstone.schemas import STRING, schema
from kerbstone.session import create_local_dataframe
from kerbstone.sources import files
from kerbstone.sources.delimited import (
    MULTI_LINE_READ_OPTIONS,
    QUOTED_READ_OPTIONS,
    fail_on_unclosed_quotes,
)
from kerbstone.sources.inputs import BYTES_PER_BATCH

CORRUPT_RECORD_COLUMN = "malformed_line"
HEADER_BYTES = 64 * 1024

# The directory name Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A field is either quoted, with embedded quotes doubled, or does not start with a quote.
FIELD_PATTERN = r'(?>[^",][^,]*+|"(?:[^"]++|"")*+"|)'
# Characters ignored when matching header names.
NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]*+"


class CsvLandingZone:
    """Reads the CSV deliveries under ``path`` as ``columns`` plus ``source_file``.

    A delivery is either a single file ``<name>`` or a directory ``source_file=<name>`` of part
    files that share a header. Gzip is not splittable, so use part files to read a large delivery
    in parallel. Header matching ignores case, underscores and column order.

    Every line except blank lines and headers produces a row. A line that is not a valid record
    with the header's field count has nulls in all columns and its raw text in ``malformed_line``.
    With ``multi_line``, quoted values may contain line breaks; each file is then read by a single
    task, and a malformed line fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        multi_line: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        self._multi_line = multi_line
        self._headers: dict[str, tuple[str, ...]] = {}

    def versions(self) -> DataFrame:
        """Return ``version`` (changes on redelivery) and ``largest_piece`` per ``source_file``."""
        listing_df = files.list_files(self.spark, self.path, recursiveFileLookup="true")
        max_file_size = F.max("length").alias("largest_piece")
        return listing_df.groupBy(_extract_source_file()).agg(
            files.listing_fingerprint(), max_file_size
        )

    def problems(self, names: Iterable[str]) -> dict[str, str]:
        """Return an error message for each name that is not a delivery with a valid header."""
        names = set(names)
        unknown_names = names - {name for name, _ in self._deliveries}
        errors = dict.fromkeys(
            unknown_names, f"It lies neither in {self.path} nor in a folder of pieces"
        )
        for name, path in self._chosen(names):
            try:
                self._header(path)
            except ValueError as error:
                errors[name] = str(error)
        return errors

    def read(
        self, names: Iterable[str] | None = None, num_partitions: int | None = None
    ) -> DataFrame:
        """Read the named deliveries (default: all). Raises the first of :meth:`problems`.

        If ``num_partitions`` is set, the text is repartitioned before parsing, so the single task
        that reads a large gzip file does little more than decompress it.
        """
        paths_by_header = defaultdict(list)
        for _, path in self._chosen(names):
            paths_by_header[self._header(path)].append(files.escape_glob(path))
        dfs = [
            self._read_alike(paths, header, num_partitions)
            for header, paths in paths_by_header.items()
        ]
        if not dfs:
            metadata_columns = dict.fromkeys(
                ["source_file", CORRUPT_RECORD_COLUMN], STRING
            )
            return create_local_dataframe(
                self.spark, [], schema(self.columns, **metadata_columns)
            )
        return reduce(DataFrame.union, dfs)

    def stream(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream deliveries as they arrive, parsing them line by line.

        Headers are not known in advance, so a delivery whose column order differs from the
        declared schema fails the stream.
        """
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        lines_df = reader.text(self.path, recursiveFileLookup=True).select(
            "*", _extract_source_file()
        )
        return self._parsed(lines_df, self.columns.names)

    @cached_property
    def _deliveries(self) -> list[tuple[str, str]]:
        if not files.is_directory(self.spark, self.path):
            return [
                (
                    self.path.rpartition("/")[2],
                    files.qualify_path(self.spark, self.path),
                )
            ]
        directory = files.qualify_path(self.spark, self.path)
        partition_paths = files.list_partition_paths(
            self.spark, directory, "source_file"
        )
        names = filter(files.is_visible, files.list_directory(self.spark, directory))
        entries = [
            *(
                ("" if name == HIVE_DEFAULT_PARTITION else name, path)
                for name, path in partition_paths.items()
            ),
            *(
                (name, f"{directory}/{name}")
                for name in names
                if not name.startswith("source_file=")
            ),
        ]
        return [(name, path) for name, path in entries if self._first_piece(path)]

    def _chosen(self, names: Iterable[str] | None) -> list[tuple[str, str]]:
        requested = None if names is None else set(names)
        return [
            delivery
            for delivery in self._deliveries
            if requested is None or delivery[0] in requested
        ]

    def _first_piece(self, path: str | None) -> str | None:
        while path and files.is_directory(self.spark, path):
            name = files.find_any_data_file(self.spark, path)
            path = name and f"{path}/{name}"
        return path

    def _header(self, path: str) -> tuple[str, ...]:
        if path not in self._headers:
            part_file = self._first_piece(path)
            head = files.first_bytes(self.spark, part_file, HEADER_BYTES).removeprefix(
                codecs.BOM_UTF8
            )
            line = re.match(r"[\r\n]*([^\r\n]*)", head.decode(errors="replace"))[1]
            header = tuple(next(csv.reader([line])))
            header_names = set(map(_normalize_column_name, header))
            if missing := [
                name
                for name in self.columns.names
                if _normalize_column_name(name) not in header_names
            ]:
                raise ValueError(f"The header of {path} lacks {', '.join(missing)}")
            self._headers[path] = header
        return self._headers[path]

    def _read_alike(
        self, paths: list[str], header: Sequence[str], num_partitions: int | None
    ) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if self._multi_line:
            reader = reader.options(**MULTI_LINE_READ_OPTIONS, enforceSchema="false")
            df = fail_on_unclosed_quotes(
                reader.csv(paths, _build_string_schema(header))
            )
        else:
            df = reader.text(paths)
        df = df.select("*", _extract_source_file())
        df = df.repartition(num_partitions) if num_partitions else df
        if self._multi_line:
            return self._typed(df.select("*", lit(None)), header)
        return self._parsed(df, header)

    def _parsed(self, lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
        line = col("value")
        header_pattern = "".join(
            f"(?=.*?{_build_column_name_pattern(name)})" for name in self.columns.names
        )
        is_header = line.rlike(rf"(?i)\A{header_pattern}")
        is_expected = matches(
            line,
            f"(?i){NON_ALPHANUMERIC_PATTERN}{_build_column_name_pattern(''.join(header))}",
        )
        error_message = concat(lit("This header differs from the expected one: "), line)
        is_data = when(~is_header, ~is_blank(line)).when(is_expected, False)

        # Spark's parser handles stray quotes unreliably and fails on very wide lines, so skip both.
        is_valid = matches(line, ",".join([FIELD_PATTERN] * len(header)))
        record = from_csv(
            when(is_valid, line),
            _build_string_schema(_places(header)).toDDL(),
            QUOTED_READ_OPTIONS,
        )
        records_df = lines_df.filter(is_data.otherwise(raise_error(error_message)))
        records_df = records_df.withColumn("record", evaluate_once(record))
        corrupt_record = when(isnull("record"), line).alias(CORRUPT_RECORD_COLUMN)
        return self._typed(
            records_df.select("record.*", "source_file", corrupt_record), header
        )

    def _typed(self, raw_df: DataFrame, header: Sequence[str]) -> DataFrame:
        """Select and cast the declared columns, keeping the source file and the malformed line."""
        field_by_name = dict(zip(map(_normalize_column_name, header), _places(header)))
        projection = (
            col(field_by_name[_normalize_column_name(name)]).alias(name)
            for name in self.columns.names
        )
        positional_df = raw_df.toDF(
            *_places(header), "source_file", CORRUPT_RECORD_COLUMN
        )
        selected_df = positional_df.select(
            *projection, "source_file", col(CORRUPT_RECORD_COLUMN).cast(STRING)
        )
        return cast_columns(
            selected_df, {field.name: field.dataType for field in self.columns}
        )


def _normalize_column_name(name: str) -> str:
    return re.sub(NON_ALPHANUMERIC_PATTERN, "", name.lower())


def _build_column_name_pattern(name: str) -> str:
    """Build a regex for the letters and digits of ``name``, allowing separators after each."""
    return "".join(
        character + NON_ALPHANUMERIC_PATTERN
        for character in _normalize_column_name(name)
    )


def _places(header: Sequence[str]) -> list[str]:
    """Return positional field names, which unlike header names are always unique."""
    return [f"field_{index}" for index in range(len(header))]


def _build_string_schema(header: Sequence[str]) -> StructType:
    return StructType([StructField(name, STRING) for name in header])


def _extract_source_file() -> Column:
    """Extract the delivery name from the file path of a scanned row."""
    parent = substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    partition_value = percent_decode(
        percent_decode(substr(parent, lit(len("source_file=") + 1)))
    )
    multipart_name = when(
        parent.startswith("source_file="),
        replace(partition_value, lit(HIVE_DEFAULT_PARTITION)),
    )
    return multipart_name.otherwise(source_file_name()).alias("source_file")
