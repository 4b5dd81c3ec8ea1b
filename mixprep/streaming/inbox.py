"""Watch an inbox for upload files, and publish each matrix once its upload is complete and valid.

See ``mixprep.sources.upload_folders`` for the inbox layout. The job's folder contains:

- ``matrices/upload_id=<id>.csv``: the matrix of every published upload, never partially written;
- ``status``: a table with each upload's status and reasons;
- ``files``: a table with each ingested file's location and its contents, aggregated by day;
- ``withdrawn``: the matrices of uploads that were published and later rejected.

A file is parsed in the batch in which it arrives, and again only if another file of the same kind,
another part file or its charset sidecar arrives later. Only the folders of those files are listed
when reading a batch. A batch's cost therefore depends on its own files, and the result does not
depend on arrival order.
"""

import json
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline_outer,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from mixprep.functions.numbers import sum_money
from mixprep.operators.daily import union_tables
from mixprep.operators.matrix import ACTIVE_FLAGS, assemble_matrix
from mixprep.operators.spine import with_active_vehicles
from mixprep.plans.uploads.matrices import (
    UPLOAD_KEYS,
    find_anchor_problems,
    matrix_aggregates,
    to_matrix_inputs,
    build_upload_settings,
)
from mixprep.plans.uploads.validation import (
    validate_files,
    file_problem_reason,
    aggregate_records_by_day,
)
from mixprep.session import limit_listing_tasks, many_small_files, materialize
from mixprep.settings import MatrixSettings
from mixprep.sources import uploads
from mixprep.sources.file_system import Folder, escape_glob
from mixprep.sources.keyed_table import KeyedTable
from mixprep.sources.matrix_files import (
    file_name,
    parse_matrix_fields,
    serialize_matrices,
)
from mixprep.sources.plain_files import FileStore
from mixprep.sources.upload_folders import (
    UploadFiles,
    filter_upload_files,
    read_upload_files,
)
from mixprep.streaming.runtime import StreamJob
from mixprep.vocabulary import MONEY_TOTAL_TYPE

WAITING = "waiting"
REJECTED = "rejected"
PUBLISHED = "published"

_STATUS_SCHEMA = (
    "upload_id string, status string, reasons array<string>, outcomes array<string>"
)
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark skips files over a week older than the newest, which could drop moved files.
_MAX_FILE_AGE = "36500d"


class InboxProcessor:
    """Manages the state tables and published files of one inbox, with fixed ``settings``."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: MatrixSettings
    ) -> None:
        self._spark, self._settings = spark, settings
        self._files = KeyedTable(spark, f"{folder}/files", uploads.FILE_KEYS)
        self._status = KeyedTable(spark, f"{folder}/status", UPLOAD_KEYS)
        self._plain = FileStore(spark, folder)

    def has_read(self, batch: str) -> bool:
        return self._files.has_batch(batch)

    def places(self, new_files: DataFrame) -> DataFrame:
        """Return the current and past ``folders`` of each upload and file kind in ``new_files``."""
        keys = list(uploads.FILE_KEYS)
        locations = materialize(new_files.distinct())
        if self._files.exists():
            existing = self._files.read(broadcast(locations.select(*keys)))
            if "folders" in existing.columns:
                locations = locations.unionByName(
                    existing.select(*keys, explode("folders").alias("folder"))
                )
        return materialize(
            locations.groupBy(*keys).agg(collect_set("folder").alias("folders"))
        )

    def take_in(self, new_files: UploadFiles, locations: DataFrame, batch: str) -> None:
        """Validate a batch's files and upsert their ``locations`` and daily matrix inputs."""
        keys = list(uploads.FILE_KEYS)
        settings = self._settings
        headers = materialize(uploads.file_headers(new_files.lines))
        days = materialize(
            aggregate_records_by_day(
                new_files.lines, headers, matrix_aggregates(settings)
            )
        )
        checks = validate_files(
            headers, days, uploads.get_required_headers(settings.kpi, settings.measure)
        )

        day_struct = struct(*days.drop(*checks.columns).columns)
        days_by_file = (
            days.dropna(subset="date")
            .groupBy(*keys)
            .agg(collect_list(day_struct).alias("days"))
        )
        has_outcomes = (col("file_kind") == "kpi") & isnotnull("days")
        outcomes = array_sort(array_except("headings", lit(["Date"])))
        parsed_files = checks.join(headers.drop("header_line"), keys).join(
            days_by_file, keys, "left"
        )
        result_columns = {
            "reason": file_problem_reason(),
            "outcomes": when(has_outcomes, outcomes),
        }
        files = union_tables(
            [parsed_files.withColumns(result_columns), new_files.problems]
        )
        self._files.upsert(files.join(broadcast(locations), keys, "left"), batch)

    def settle(self, batch: str) -> None:
        """Update the status of uploads with a file in ``batch``, and publish or withdraw matrices.

        The status is committed last, so a batch retried before that computes the same result.
        """
        if self._status.has_batch(batch):
            return
        # Safe to broadcast: a batch has a bounded number of files, and therefore of uploads.
        changed_uploads = broadcast(
            self._files.changes(batch).select(*UPLOAD_KEYS).distinct()
        )
        files = materialize(self._files.read(changed_uploads))
        statuses = materialize(self._decisions(files))
        is_published = col("status") == PUBLISHED

        ready_files = files.join(
            broadcast(statuses.filter(is_published)), list(UPLOAD_KEYS), "left_semi"
        )
        file_operations = [
            self._plain.write(
                self._texts(ready_files).withColumn("file", matrix_path())
            )
        ]
        if self._status.exists():
            unpublished = broadcast(statuses.filter(~is_published).select(*UPLOAD_KEYS))
            archive_path = concat(
                lit(f"withdrawn/batch-{batch}/"), file_name(UPLOAD_KEYS)
            )
            to_withdraw = self._status.read(unpublished).filter(is_published)
            path_columns = {"file": matrix_path(), "kept_as": archive_path}
            file_operations.append(
                self._plain.set_aside(to_withdraw.withColumns(path_columns))
            )
        union_tables(file_operations).write.format("noop").mode("append").save()
        self._status.upsert(statuses, batch)

    def status(self) -> DataFrame:
        """Return each upload's ``status``, the ``reasons`` for it, and its KPI ``outcomes``."""
        if not self._status.exists():
            return self._spark.createDataFrame([], _STATUS_SCHEMA)
        return self._status.read()

    def _decisions(self, files: DataFrame) -> DataFrame:
        check_results = [files.select(*uploads.FILE_KEYS, "reason", "outcomes")]
        if not self._settings.dense:
            check_results.append(find_anchor_problems(files, _to_record_days(files)))
        summary = (
            union_tables(check_results)
            .groupBy(*UPLOAD_KEYS)
            .agg(
                collect_set("file_kind").alias("kinds"),
                collect_set(concat("file_kind", lit(": "), "reason")).alias("faults"),
                coalesce(F.max("outcomes"), array()).alias("outcomes"),
            )
        )
        missing_kinds = array_except(lit(list(uploads.LAYOUTS)), "kinds")
        missing_reasons = transform(
            missing_kinds, lambda kind: concat(kind, lit(": the file is missing"))
        )
        status = when(size("faults") > 0, REJECTED).when(
            size(missing_kinds) > 0, WAITING
        )
        return summary.select(
            *UPLOAD_KEYS,
            status.otherwise(PUBLISHED).alias("status"),
            array_sort(concat("faults", missing_reasons)).alias("reasons"),
            "outcomes",
        )

    def _texts(self, files: DataFrame) -> DataFrame:
        days = _to_record_days(files)
        settings = self._settings
        matrix = assemble_matrix(
            to_matrix_inputs(days), settings, in_feed_order=not settings.dense
        )
        # An upload with no matrix rows still gets a header based on its active vehicles.
        flagged_days = with_active_vehicles(days, UPLOAD_KEYS, settings.active_vehicles)
        headers = flagged_days.select(*UPLOAD_KEYS, *ACTIVE_FLAGS).distinct()
        return serialize_matrices(union_tables([matrix, headers]), UPLOAD_KEYS)


def watch_inbox(
    spark: SparkSession,
    inbox_dir: str,
    folder: str,
    settings: MatrixSettings = build_upload_settings("dense"),
    charset: str | None = "UTF-8",
    max_files_per_batch: int = 10_000,
) -> StreamJob:
    """Build a job that ingests ``inbox_dir`` into ``folder``. Its result is each upload's status.

    An upload is ``rejected`` if one of its files is invalid or it has two of the same kind,
    ``waiting`` while a file is missing, and otherwise ``published``. Files should appear atomically,
    by a rename or an upload. A file may be archived once its batch completes. A later file of the
    same kind under another name then replaces it instead of counting as a duplicate.

    Spark lists the inbox in the background using the session's configuration, so this calls
    ``limit_listing_tasks``. Otherwise the listing would launch one task per file.

    Args:
        spark: The Spark session.
        inbox_dir: The directory in which upload folders arrive.
        folder: The output directory for the matrices, state tables and checkpoint.
        settings: From ``build_upload_settings``. Must match those ``folder`` was created with.
        charset: Default charset for files that declare none; see ``read_upload_files``.
        max_files_per_batch: Maximum number of new files per micro-batch.
    """
    _require_same_settings(
        Folder(spark, folder), {**asdict(settings), "charset": charset}
    )
    processor = InboxProcessor(spark, folder, settings)
    limit_listing_tasks(spark)

    def read_batch_files(locations: DataFrame) -> UploadFiles:
        # Safe to collect: a batch has a bounded number of files.
        rows = locations.collect()
        exists = Folder(spark, inbox_dir).exists
        folders = sorted({unquote(uri) for row in rows for uri in row.folders})
        existing_folders = [escape_glob(path) for path in folders if exists(path)]
        return read_upload_files(
            spark, existing_folders, charset, only=[row[:2] for row in rows]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = str(batch_id)
        with many_small_files(spark):
            if not processor.has_read(batch):
                locations = processor.places(batch_df)
                processor.take_in(read_batch_files(locations), locations, batch)
            processor.settle(batch)

    # The stream only discovers files. They are read separately, as binaryFile is not splittable.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    with many_small_files(spark):
        files = reader.load(
            inbox_dir, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
        )
    new_files = filter_upload_files(files).select(*uploads.FILE_KEYS, "folder")
    return StreamJob(
        spark,
        folder,
        new_files.writeStream.foreachBatch(process_batch),
        processor.status,
    )


def matrix_path() -> Column:
    """Return the path of an upload's matrix file, relative to the job's folder."""
    return concat(lit("matrices/"), file_name(UPLOAD_KEYS))


def with_control_totals(status: DataFrame, folder: str) -> DataFrame:
    """Read each upload's matrix by its path, and add its ``row_count`` and ``national_total``.

    Both are null for an upload without a file, and 0 for a file with only a header.
    """
    files = FileStore(status.sparkSession, folder).read(
        status.withColumn("file", matrix_path())
    )
    has_file = count("header") > 0
    national_total = sum_money(col("fields")["National_Raw"].cast(MONEY_TOTAL_TYPE))
    return (
        parse_matrix_fields(files)
        .groupBy(*status.columns)
        .agg(
            when(has_file, count("position")).alias("row_count"),
            when(has_file, national_total).alias("national_total"),
        )
    )


def _to_record_days(files: DataFrame) -> DataFrame:
    """Explode stored files into the daily rows of ``aggregate_records_by_day``.

    A file with no dated records yields one row of nulls.
    """
    return files.select(*uploads.FILE_KEYS, inline_outer("days"))


def _require_same_settings(folder: Folder, settings: dict) -> None:
    requested = json.dumps(settings)
    stored = folder.read_text("settings.json")
    if stored is None:
        folder.write_text("settings.json", requested)
    elif stored != requested:
        raise ValueError(f"This folder was started with other settings: {stored}")
