"""Large uploads, and large numbers of uploads, are read without skew or recomputation."""

import gzip

import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from mixprep.operators.joins import BROADCAST_LIMIT_SETTING
from mixprep.plans.uploads.loading import load_upload_folders
from mixprep.sources import upload_folders, uploads
from mixprep.sources.gzip_lines import read_gzip_lines
from mixprep.sources.upload_folders import read_upload_files
from tests.small_campaign import UPLOAD_FILES, write_upload
from tests.support import assert_same_rows, rows_of, session_settings, tasks_by_stage


def test_large_file_is_split_across_partitions(spark, tmp_path):
    content = b"".join(b"%d\n" % i for i in range(1, 100_001))
    (tmp_path / "kpi.csv.gz").write_bytes(gzip.compress(content))
    lines_df = read_upload_files(spark, str(tmp_path)).lines
    correctly_numbered_df = lines_df.filter(
        col("line_bytes").cast("string") == col("line_no").cast("string")
    )
    partition_sizes = [
        size
        for _, size in correctly_numbered_df.groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) <= 50_000


def test_decompressed_lines_use_few_arrow_batches_without_repeating_paths(
    spark, tmp_path, monkeypatch
):
    lines_by_path = {}
    for file_index, line_count in enumerate([*[100] * 20, 60_000, 0, *[100] * 20]):
        path = tmp_path / f"{file_index}.gz"
        lines = [b"%02d,%06d" % (file_index, i) for i in range(line_count)]
        path.write_bytes(gzip.compress(b"\n".join(lines)))
        lines_by_path[path.as_uri()] = lines
    paths_table = pa.table({"path": list(lines_by_path)})
    batch_sizes = []
    files_df = spark.createDataFrame(paths_table)
    original_map_in_arrow = type(files_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        batch_sizes.extend(
            batch.nbytes for batch in func(iter(paths_table.to_batches()))
        )
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)
    expected = [(path, line) for path, lines in lines_by_path.items() for line in lines]
    assert read_gzip_lines(files_df).collect() == expected
    assert len(batch_sizes) <= 5 and max(batch_sizes) < 1 << 20
    assert sum(batch_sizes) < 2 * sum(len(line) for _, line in expected)


def test_load_extracts_headers_in_one_pass_over_first_lines(
    spark, tmp_path, monkeypatch
):
    scanned_line_counts = []
    original_file_headers = uploads.file_headers

    def spy_file_headers(lines):
        scanned_line_counts.append(lines.count())
        return original_file_headers(lines)

    for module in (uploads, upload_folders):
        monkeypatch.setattr(module, "file_headers", spy_file_headers, raising=False)
    write_upload(tmp_path / "acme")
    loads = load_upload_folders(spark, str(tmp_path / "acme"), str(tmp_path / "out"))
    assert scanned_line_counts == [len(UPLOAD_FILES)]
    for kind, text in UPLOAD_FILES.items():
        line_numbers = {
            line_no for (line_no,) in loads[kind].records.select("line_no").collect()
        }
        assert line_numbers == set(range(2, len(text.splitlines()) + 1))


def test_lines_are_not_reshuffled_per_action_when_files_exceed_broadcast_limit(
    spark, tmp_path
):
    for upload in range(3):
        write_upload(tmp_path / str(upload))
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "-1"}):
        lines_df = read_upload_files(spark, str(tmp_path)).lines
    with tasks_by_stage(spark) as stages:
        actual = rows_of(lines_df)
    assert len(stages) == 1
    assert_same_rows(actual, rows_of(read_upload_files(spark, str(tmp_path)).lines))
