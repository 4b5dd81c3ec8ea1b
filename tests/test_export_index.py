"""Exported files are named after their series key and listed in an index written by Spark."""

import pytest
from pyspark.sql.functions import col, lit

from mixprep.sources.file_system import Folder
from mixprep.sources.matrix_files import (
    copy_to_fixed_paths,
    read_matrix_files,
    write_matrix_files,
)
from mixprep.sources.plain_files import FileStore
from tests.support import read_index, stopped_before_the_manifest


def create_series_matrix(spark, num_series):
    """Create a matrix in which series n has n % 3 + 1 rows, in descending row order."""
    row_index_expr = "explode(sequence(id % 3 + 1, 1)) AS row_index"
    return spark.range(num_series).selectExpr(
        "id AS shop", row_index_expr, "id AS kpi_raw"
    )


def test_manifest_size_is_independent_of_series_count(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    manifest_sizes = set()
    for num_series in (2, 3_000):
        write_matrix_files(create_series_matrix(spark, num_series), tmp_path, ["shop"])
        manifest_sizes.add((tmp_path / "manifest.json").stat().st_size)
        index = read_index(tmp_path)
        assert sorted(index["shop"]) == list(range(num_series))
        for shop, file, row_count, size in index.itertuples(index=False):
            expected_text = ",KPI_Raw\n" + "".join(
                f"{i + 1},{shop}\n" for i in range(shop % 3 + 1)
            )
            assert file.endswith(f"/files/shop={shop}.csv")
            assert (tmp_path / file).read_text() == expected_text
            assert (row_count, size) == (shop % 3 + 1, len(expected_text))
    assert (
        len(manifest_sizes) == 1
        and read_matrix_files(spark, tmp_path, ["shop"]).count() == 6_000
    )


def test_every_key_maps_to_unique_file_inside_export_directory(spark, tmp_path):
    output_dir = tmp_path / "a b%20é"
    names = [
        None,
        "",
        "../../up",
        "a/b",
        "a%2Fb",
        " a",
        'a\n"b",',
        "é" * 300,
        "é" * 299 + "e",
    ]
    rows = [(name, 1, i) for i, name in enumerate(names)]
    matrix_df = spark.createDataFrame(rows, "shop string, row_index int, kpi_raw int")
    write_matrix_files(matrix_df, output_dir, ["shop"])

    files = [output_dir / file for file in read_index(output_dir)["file"]]
    assert len(set(files)) == len(names) and set(files) == set(
        files[0].parent.iterdir()
    )
    actual_df = read_matrix_files(spark, output_dir, ["shop"]).select(
        col("fields")["KPI_Raw"], "shop"
    )
    assert (
        sorted(actual_df.collect())[2:]
        == [(str(i), name) for i, name in enumerate(names)][2:]
    )


def test_reading_truncated_file_raises(spark, tmp_path):
    folder = write_matrix_files(create_series_matrix(spark, 3), tmp_path, ["shop"])
    (tmp_path / folder / "shop=2.csv").write_text(",KPI_Raw\n1,2\n")
    with pytest.raises(Exception, match="Not the file that was exported: .*shop=2.csv"):
        read_matrix_files(spark, tmp_path, ["shop"]).collect()


def test_fixed_paths_do_not_retain_stale_rows(spark, tmp_path, monkeypatch):
    write_matrix_files(create_series_matrix(spark, 3), tmp_path, ["shop"])
    # The first copy crashes after writing its files but before committing its manifest.
    with stopped_before_the_manifest(monkeypatch, skip=1):
        copy_to_fixed_paths(spark, tmp_path)
    assert (tmp_path / "current/shop=1.csv").read_text() == ",KPI_Raw\n1,1\n2,1\n"

    write_matrix_files(
        create_series_matrix(spark, 1).withColumn("kpi_raw", lit(9)), tmp_path, ["shop"]
    )
    copy_to_fixed_paths(spark, tmp_path)
    contents = {
        file.name: file.read_text() for file in (tmp_path / "current").iterdir()
    }
    assert contents == {
        "shop=0.csv": ",KPI_Raw\n1,9\n",
        "shop=1.csv": "",
        "shop=2.csv": "",
    }


def test_write_and_set_aside_are_idempotent(spark, tmp_path):
    store = FileStore(spark, str(tmp_path))
    files_df = spark.sql(
        "SELECT 'now/a.csv' AS file, 'then/a.csv' AS kept_as, 'é' AS text"
    )
    assert [store.write(files_df).first().bytes for _ in range(2)] == [2, 2]
    assert [store.set_aside(files_df).first().found for _ in range(2)] == [True, False]
    assert store.read(files_df).first().text is None
    assert [file.read_text() for file in tmp_path.glob("*/*")] == ["é"]
