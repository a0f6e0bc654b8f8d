"""Read raw JSON files from a folder or from an archive table with one row per file."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, substr, when
from pyspark.sql.streaming import DataStreamReader

from playmart import filesystem, scratch
from playmart.operators.joins import union_all
from playmart.operators.sizing import get_conf_bytes, fills_all_cores
from playmart.session import with_settings
from playmart.sources.cutting import (
    split_files_into_records,
    assemble_records_from_lines,
)
from playmart.sources.file_names import COMPRESSED, mirror_hidden_files, original_path
from playmart.sources.listing import has_many_files, list_files, read_whole_files

ARCHIVE_DDL = "path string, arrived_at timestamp_ntz, body string"
WHOLE_FILE_BYTES = 32 * 1024 * 1024

# By default, the streaming file source skips files more than a week older than the newest file.
_ANY_FILE_AGE = "36500d"
# Cost of opening a file, in bytes of JSON that could be parsed in the same time. Spark's multi-megabyte
# default leaves tasks nearly empty when files are tiny.
_OPEN_COST_BYTES = 8 * 1024
# Spark's scan recurses for each consecutive file that yields no rows, so many thousands overflow the stack.
_FILES_PER_TASK = 1000
# Average number of listed files per task, leaving headroom for uneven partitioning.
_FILES_PER_SHARE = _FILES_PER_TASK // 2
# Spark looks up explicit paths one at a time. Above this many files, listing their folders is faster.
_FILES_NAMED = 10_000
# A level with more folders than this is listed in parallel on the executors.
_FOLDERS_LISTED_IN_TURN = 8
_LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"
# File systems where a file status lookup on the driver is cheaper than collecting it from an executor.
_QUICK_TO_LIST = ("file:", "hdfs:")
# Repartition in chunks: adjacent records are similar, so they compress and aggregate better together.
_RECORDS_DEALT_TOGETHER = 32

_LISTING_DDL = "path string, modificationTime timestamp, length bigint, content binary"


def extract_archived_records(archive_df: DataFrame) -> DataFrame:
    """Explode each archived file's `body` into records with a 1-based `record_no` and `raw_text`.

    Each file is a single row and cannot be split on read. If the archive has an input split for every
    core, no single row can dominate the work. Smaller archives can be skewed, so their records are
    repartitioned before parsing, which is far more expensive than splitting.
    """
    records_df = split_files_into_records(archive_df)
    return (
        records_df if fills_all_cores(archive_df) else _repartition_records(records_df)
    )


def _repartition_records(records_df: DataFrame) -> DataFrame:
    num_partitions = records_df.sparkSession.sparkContext.defaultParallelism
    return records_df.repartition(
        num_partitions, "path", expr(f"record_no DIV {_RECORDS_DEALT_TOGETHER}")
    )


def stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a streaming reader that accepts landing files of any age."""
    reader = spark.readStream.option("maxFileAge", _ANY_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


class JsonFolder:
    """Recursively reads all files under a root folder and reports their paths relative to that root.

    Files up to `whole_file_bytes` are read whole, many per task. Larger files are split into blocks
    across tasks, and compressed files are read as a stream. All methods produce the same records.

    Spark skips names that start with `.` or `_`, so those files are read from copies in `mirror`, which
    defaults to a scratch folder. A stream that must survive application restarts needs a persistent mirror.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        mirror: str | None = None,
    ):
        self.root = filesystem.qualify_path(spark, root).rstrip("/")
        self.mirror = (
            filesystem.qualify_path(spark, mirror)
            if mirror
            else scratch.create_temp_folder(spark)
        )
        filesystem.make_folder(spark, self.mirror)
        self.whole_file_bytes = whole_file_bytes
        self._roots = [
            filesystem.escape_glob(folder) for folder in (self.root, self.mirror)
        ]
        self._cores = spark.sparkContext.defaultParallelism
        self._task_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        self._spark = with_settings(
            spark,
            {
                "spark.sql.files.openCostInBytes": max(
                    _OPEN_COST_BYTES, self._task_bytes // _FILES_PER_TASK
                ),
                # Pinned so file splits stay the same across passes as executors are added or removed.
                "spark.sql.files.minPartitionNum": self._cores,
                _LISTING_THRESHOLD: _FOLDERS_LISTED_IN_TURN,
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": self._cores,
            },
        )

    def records(self) -> DataFrame:
        """Return the `path`, `record_no` and `raw_text` of every record currently in the folder.

        Files are listed on the executors and distributed across tasks. Spark's built-in listing is used instead
        for few files, for file systems that only Spark can open, and for very many large or compressed files.
        """
        if not has_many_files(self._spark, self.root):
            self.update_mirror()
            return self._records(
                self._files(self._spark.read, self._roots), self._all_lines
            )
        listing_df = list_files(self._spark, self.root)
        needs_line_scan = self._read_by_line()
        num_line_files, num_whole_files, total_bytes, is_skewed = listing_df.selectExpr(
            f"count_if({needs_line_scan})",
            f"count_if(NOT {needs_line_scan})",
            f"ifnull(sum(length) FILTER (WHERE NOT {needs_line_scan}), 0)",
            self._is_uneven(),
        ).first()
        record_dfs = []
        if num_whole_files or not num_line_files:
            num_tasks = max(
                min(num_whole_files, self._cores),
                1 + num_whole_files // _FILES_PER_SHARE,
                1 + total_bytes // self._task_bytes,
            )
            records_df = split_files_into_records(
                read_whole_files(
                    listing_df.filter(f"NOT {needs_line_scan}"), self.root, num_tasks
                )
            )
            record_dfs.append(
                _repartition_records(records_df) if is_skewed else records_df
            )
        if num_line_files:
            self.update_mirror()
            lines_df = (
                self._listed_lines(listing_df.filter(needs_line_scan))
                if num_line_files <= _FILES_NAMED
                else self._all_lines()
            )
            record_dfs.append(self._relative(assemble_records_from_lines(lines_df)))
        return union_all(record_dfs).withColumn("path", original_path(col("path")))

    def watch(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the files that land in the folder or its mirror. Pass each micro-batch to `records_of`.

        Spark lists all files on every trigger, then lists each new file again for its batch. Parallel listing
        returns each listing to the driver as one job result, so it is only enabled where listing is slow.
        """
        has_fast_listing = self.root.startswith(_QUICK_TO_LIST)
        spark = (
            with_settings(self._spark, {_LISTING_THRESHOLD: 2**31 - 1})
            if has_fast_listing
            else self._spark
        )
        return union_all(
            self._files(stream_reader(spark, max_files_per_batch), root)
            for root in self._roots
        )

    def update_mirror(self) -> None:
        """Copy hidden data files to the mirror so Spark can read them."""
        mirror_hidden_files(self._spark, self.root, self.mirror)

    def records_of(self, files: DataFrame) -> DataFrame:
        """Extract the records from one micro-batch of `watch`."""
        return self._records(
            files, lambda: self._lines_of(files.filter(self._read_by_line()))
        )

    def _records(
        self, files: DataFrame, read_lines: Callable[[], DataFrame]
    ) -> DataFrame:
        needs_line_scan = self._read_by_line()
        # This reads only file metadata, not file contents.
        any_needs_line_scan, is_skewed = files.selectExpr(
            f"bool_or({needs_line_scan})", self._is_uneven()
        ).first()
        records_df = split_files_into_records(
            files.filter(f"NOT {needs_line_scan}").select("path", "body")
        )
        if is_skewed:
            records_df = _repartition_records(records_df)
        if any_needs_line_scan:
            records_df = records_df.unionByName(
                assemble_records_from_lines(read_lines())
            )
        return self._relative(records_df).withColumn("path", original_path(col("path")))

    def _all_lines(self) -> DataFrame:
        text_df = self._spark.read.text(
            self._roots, lineSep="\n", recursiveFileLookup=True
        )
        return text_df.filter(
            self._read_by_line("_metadata.file_name", "_metadata.file_size")
        )

    def _listed_lines(self, listing_df: DataFrame) -> DataFrame:
        base_path = when(expr("path = file"), self.root).otherwise(self.mirror)
        return self._lines_of(
            listing_df.withColumn("path", concat_ws("/", base_path, "path"))
        )

    def _lines_of(self, files: DataFrame) -> DataFrame:
        path_rows = files.select("path").toLocalIterator()
        return self._spark.read.text(
            [filesystem.escape_glob(row.path) for row in path_rows], lineSep="\n"
        )

    def _relative(self, records_df: DataFrame) -> DataFrame:
        prefix_length = when(
            col("path").startswith(f"{self.mirror}/"), len(self.mirror)
        ).otherwise(len(self.root))
        return records_df.withColumn("path", substr("path", prefix_length + 2))

    def _is_uneven(self) -> str:
        """Build a SQL skew check: a file read whole exceeds the mean bytes per core. Only small inputs can do so."""
        return f"max(length) FILTER (WHERE NOT {self._read_by_line()}) > sum(length) / {self._cores}"

    def _read_by_line(self, path: str = "path", length: str = "length") -> str:
        return f"({length} > {self.whole_file_bytes} OR {path} RLIKE r'{COMPRESSED}')"

    def _files(
        self, reader: DataFrameReader | DataStreamReader, roots: str | list[str]
    ) -> DataFrame:
        """Load each file's `path`, `length` and `body`. The body is null for files over `whole_file_bytes`."""
        listing_df = (
            reader.format("binaryFile")
            .schema(_LISTING_DDL)
            .option("recursiveFileLookup", True)
            .load(roots)
        )
        small_files_df = listing_df.filter(f"length <= {self.whole_file_bytes}")
        large_files_df = listing_df.filter(f"length > {self.whole_file_bytes}")
        return small_files_df.selectExpr(
            "path", "length", "string(content) AS body"
        ).union(large_files_df.selectExpr("path", "length", "NULL"))
