"""Test the CSV upload jobs and their stored output against a pure-Python reference parser."""

import csv
from pathlib import Path

import pytest

from mixprep.plans.uploads import loading
from mixprep.plans.uploads.matrices import dense_matrix_from_csv, sparse_matrix_from_csv
from mixprep.plans.uploads.validation import validate_uploads
from mixprep.sources.published import PublishedFolder, read_published
from mixprep.streaming.upload_totals import stream_csv_category_totals
from tests import plain_uploads as plain
from tests.support import assert_same_rows, rows_of, read_table_rows


@pytest.fixture(scope="session")
def uploads(data_dir):
    return plain.parse_uploads(read_table_rows(data_dir, "upload_lines"))


def get_files_by_kind(uploads, kind):
    return [(upload, files[kind]) for upload, files in uploads.items() if kind in files]


def assert_quarantine(spark, output, data_dir, uploads, kind):
    raw_lines = {
        (line["upload_id"], line["line_no"]): line
        for line in read_table_rows(data_dir, "upload_lines")
        if line.pop("file_kind") == kind
    }
    expected = []
    for upload, file in get_files_by_kind(uploads, kind):
        for line_no in file.records.keys() - {
            line_no for line_no, _, _ in file.dated()
        }:
            status = "bad" if file.records[line_no] is None else "undated"
            expected.append({**raw_lines[upload, line_no], "status": status})
    assert_same_rows(
        rows_of(loading.read_load_result(spark, output).quarantine), expected
    )


def test_validation(spark, data_dir, uploads):
    expected = [
        {"upload_id": upload, **plain.validate_file(files, kind)}
        for upload, files in uploads.items()
        for kind in plain.REQUIRED_COLUMNS
    ]
    assert_same_rows(rows_of(validate_uploads(spark, data_dir)), expected)


def test_airing_load(spark, data_dir, uploads, tmp_path):
    expected = []
    for upload, file in get_files_by_kind(uploads, "airings"):
        for line_no, values in file.records.items():
            parsed = {
                name.lower(): (values or {}).get(name)
                for name in plain.PARSERS["airings"]
            }
            status = (
                "bad"
                if values is None
                else "ok" if parsed["airing_date"] else "undated"
            )
            expected.append(
                {"upload_id": upload, "line_no": line_no, "status": status, **parsed}
            )
    assert_same_rows(
        rows_of(loading.load_airing_csv(spark, data_dir, tmp_path)), expected
    )
    assert_quarantine(spark, tmp_path, data_dir, uploads, "airings")


def test_kpi_load(spark, data_dir, uploads, tmp_path):
    expected = [
        {
            "upload_id": upload,
            "line_no": line_no,
            "kpi_name": name,
            "date": date,
            "kpi_value": value,
        }
        for upload, file in get_files_by_kind(uploads, "kpi")
        for line_no, date, values in file.dated()
        for name, value in values.items()
        if name != "Date"
    ]
    assert_same_rows(rows_of(loading.load_kpi_csv(spark, data_dir, tmp_path)), expected)
    assert_quarantine(spark, tmp_path, data_dir, uploads, "kpi")


def test_vehicle_load_is_idempotent(spark, data_dir, uploads, tmp_path):
    expected = [
        {
            "upload_id": upload,
            "line_no": line_no,
            "vehicle": vehicle,
            "date": date,
            "spend": values.get(f"{prefix}_Spend"),
            "impressions": values.get(f"{prefix}_Impressions"),
        }
        for upload, file in get_files_by_kind(uploads, "vehicles")
        for line_no, date, values in file.dated()
        for vehicle, prefix in plain.VEHICLE_HEADERS.items()
    ]
    for _ in range(2):
        assert_same_rows(
            rows_of(loading.load_vehicle_csv(spark, data_dir, tmp_path)), expected
        )
    assert_same_rows(rows_of(loading.read_load_result(spark, tmp_path).table), expected)
    assert_quarantine(spark, tmp_path, data_dir, uploads, "vehicles")


@pytest.mark.parametrize("dense", [True, False], ids=["dense", "sparse"])
def test_matrices_and_exported_csv_files(spark, data_dir, uploads, tmp_path, dense):
    job = dense_matrix_from_csv if dense else sparse_matrix_from_csv
    matrices = {
        upload: plain.build_matrix_rows(files, dense)
        for upload, files in uploads.items()
    }
    expected = [
        {"upload_id": upload, **row} for upload in matrices for row in matrices[upload]
    ]
    assert_same_rows(rows_of(job(spark, data_dir, tmp_path)), expected)
    assert bool(expected) == bool(uploads)

    folder = Path(PublishedFolder(spark, f"{tmp_path}/matrices").current().path)
    for upload, rows in matrices.items():
        paths = list(folder.glob(f"files/upload_id={upload}.csv"))
        assert len(paths) == bool(rows)
        for path in paths:
            csv_rows = list(csv.DictReader(path.read_text().splitlines()))
            for header, column in {
                "": "row_index",
                "Date": "date",
                "KPI_Raw": "kpi_raw",
            }.items():
                convert = float if column == "kpi_raw" else str
                values = [line[header] and convert(line[header]) for line in csv_rows]
                assert values == [
                    "" if row[column] is None else convert(row[column]) for row in rows
                ]
            amounts = [line["National_Raw"] or "None" for line in csv_rows]
            assert amounts == [str(row["national_raw"]) for row in rows]
            if dense:
                assert ("Hulu_Log" in csv_rows[0]) == (rows[0]["hulu_raw"] is not None)

    invalid_uploads = {
        upload
        for upload, files in uploads.items()
        if not all(
            plain.validate_file(files, kind)["valid"] for kind in plain.REQUIRED_COLUMNS
        )
    }
    rejected = rows_of(read_published(spark, f"{tmp_path}/rejected"))
    empty_uploads = {upload for upload, rows in matrices.items() if not rows}
    assert {row["upload_id"] for row in rejected} == (
        invalid_uploads if dense else empty_uploads
    )
    assert all(row["reason"] for row in rejected)


def test_empty_kpi_name_raises_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="KPI name"):
        dense_matrix_from_csv(spark, f"{tmp_path}/no-such-folder", kpi="")


def test_streamed_totals(spark, data_dir, uploads):
    expected = [
        {
            "upload_id": upload,
            "date": date,
            "category": category,
            "airing_count": len(costs),
            "cost": sum(costs),
        }
        for upload, file in get_files_by_kind(uploads, "airings")
        if set(plain.REQUIRED_COLUMNS["airings"]) <= set(file.headings)
        for (date, category), costs in plain.group_costs_by_date_and_category(
            file, strict=False
        ).items()
    ]
    assert_same_rows(rows_of(stream_csv_category_totals(spark, data_dir)), expected)
