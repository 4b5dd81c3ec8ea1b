"""The inbox stream ingests files incrementally and assigns each upload the correct status."""

import os
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from mixprep.cli import main
from mixprep.plans.uploads.matrices import build_upload_settings
from mixprep.sources.upload_folders import read_upload_files
from mixprep.streaming.inbox import watch_inbox, with_control_totals
from tests.small_campaign import (
    AIRINGS_CSV,
    EXPECTED_DENSE_CSV,
    UPLOAD_FILES,
    KPI_CSV,
    EXPECTED_SPARSE_CSV,
    strip_log_columns,
    write_upload,
)
from tests.support import stopped_before_the_manifest

NO_FILES = dict.fromkeys(UPLOAD_FILES)


def catch_up(spark, folder, **options):
    """Start a new job instance, process all available files, and return status rows by upload id."""
    job = watch_inbox(spark, str(folder / "in"), str(folder / "out"), **options)
    job.catch_up()
    return {row.upload_id: tuple(row[1:]) for row in job.result().collect()}


def matrices(folder):
    """Return each matrix file's text without log columns, by name, including hidden files."""
    return {
        file.name: strip_log_columns(file)
        for file in (folder / "out").glob("matrices/*")
    }


def get_header_line(text):
    return text.partition("\n")[0] + "\n"


def test_matrix_is_published_in_batch_that_completes_upload(spark, tmp_path):
    inbox = tmp_path / "in"
    write_upload(inbox / "acme", vehicles=None)
    write_upload(inbox / "bolt")
    write_upload(inbox / "broken", **NO_FILES | {"kpi": KPI_CSV + "TBD,1,1\n"})
    write_upload(inbox / "silent", airings=get_header_line(AIRINGS_CSV))
    write_upload(
        inbox / "void",
        **{kind: get_header_line(text) for kind, text in UPLOAD_FILES.items()}
    )
    (inbox / "acme" / "notes.txt").write_text("not one of its files")

    missing_reason = "{}: the file is missing".format
    kpi_columns = ["Sales", "Visits"]
    rejection_reasons = [
        missing_reason("airings"),
        "kpi: the first bad record is on line 10",
        missing_reason("vehicles"),
    ]
    expected = {
        "acme": ("waiting", [missing_reason("vehicles")], kpi_columns),
        "bolt": ("published", [], kpi_columns),
        "broken": ("rejected", rejection_reasons, kpi_columns),
        "silent": ("published", [], kpi_columns),
        "void": ("published", [], []),
    }
    expected_files = {
        "upload_id=bolt.csv": EXPECTED_DENSE_CSV,
        "upload_id=silent.csv": get_header_line(EXPECTED_DENSE_CSV),
        "upload_id=void.csv": get_header_line(EXPECTED_DENSE_CSV).replace(
            "VOD_Raw,Other_TV_Raw,", ""
        ),
    }
    assert (
        catch_up(spark, tmp_path) == expected and matrices(tmp_path) == expected_files
    )

    # Ingested files are not needed again, and the last file may have an old modification time.
    original_mtime = (tmp_path / "out/matrices/upload_id=bolt.csv").stat().st_mtime_ns
    inbox.rename(tmp_path / "archive")
    write_upload(inbox / "acme", airings=None, kpi=None)
    os.utime(inbox / "acme" / "vehicles.csv", (1e9, 1e9))
    assert catch_up(spark, tmp_path) == expected | {
        "acme": ("published", [], kpi_columns)
    }
    assert matrices(tmp_path) == expected_files | {
        "upload_id=acme.csv": EXPECTED_DENSE_CSV
    }
    assert (
        tmp_path / "out/matrices/upload_id=bolt.csv"
    ).stat().st_mtime_ns == original_mtime

    status_df = (
        watch_inbox(spark, str(inbox), str(tmp_path / "out"))
        .result()
        .select("upload_id")
    )
    assert sorted(with_control_totals(status_df, str(tmp_path / "out")).collect()) == [
        ("acme", 7, Decimal(151)),
        ("bolt", 7, Decimal(151)),
        ("broken", None, None),
        ("silent", 0, 0),
        ("void", 0, 0),
    ]


def test_duplicate_file_kind_withdraws_only_affected_matrix(
    spark, tmp_path, monkeypatch
):
    for upload in ("acme", "bolt"):
        write_upload(tmp_path / "in" / upload)
    # The job crashes after writing the matrices but before committing their status.
    simulated_crash = stopped_before_the_manifest(monkeypatch, holding='"reasons"')
    with pytest.raises(StreamingQueryException, match="stopped"), simulated_crash:
        catch_up(spark, tmp_path)
    assert matrices(tmp_path) == {
        "upload_id=acme.csv": EXPECTED_DENSE_CSV,
        "upload_id=bolt.csv": EXPECTED_DENSE_CSV,
    }

    (tmp_path / "in" / "acme" / "TVadDATA.csv").write_text(AIRINGS_CSV)
    status = catch_up(spark, tmp_path)
    duplicate_reason = (
        "airings: there are several such files, among them TVadDATA.csv and airings.csv"
    )
    assert (status["acme"][:2], status["bolt"][:2]) == (
        ("rejected", [duplicate_reason]),
        ("published", []),
    )
    assert matrices(tmp_path) == {"upload_id=bolt.csv": EXPECTED_DENSE_CSV}
    assert (
        strip_log_columns(tmp_path / "out/withdrawn/batch-1/upload_id=acme.csv")
        == EXPECTED_DENSE_CSV
    )


def test_batch_lists_only_folders_of_affected_uploads(spark, tmp_path, monkeypatch):
    inbox = tmp_path / "in"
    listed_folders = []
    special_char_id = "café [50%+]"

    def spy_read_upload_files(session, folders, *args, **kwargs):
        listed_folders.append([folder.rpartition("/in/")[2] for folder in folders])
        return read_upload_files(session, folders, *args, **kwargs)

    monkeypatch.setattr(
        "mixprep.streaming.inbox.read_upload_files", spy_read_upload_files
    )
    for upload in ("acme", "bolt", special_char_id):
        write_upload(inbox / "east" / upload)
    assert {row[0] for row in catch_up(spark, tmp_path).values()} == {"published"}

    # A file in another folder still counts as a duplicate, unless it has been archived.
    (inbox / "east" / "bolt").rename(tmp_path / "archive")
    for upload in ("acme", "bolt"):
        write_upload(inbox / "west" / upload, airings=None, vehicles=None)
    status = {upload: row[0] for upload, row in catch_up(spark, tmp_path).items()}
    assert status == {
        "acme": "rejected",
        "bolt": "published",
        special_char_id: "published",
    }
    assert listed_folders[1] == ["east/acme", "west/acme", "west/bolt"]


def test_charset_sidecar_applies_regardless_of_arrival_order(spark, tmp_path):
    inbox = tmp_path / "in"
    latin1_kpi = KPI_CSV.replace("Visits", "Café").encode("latin-1")
    write_upload(inbox / "late", kpi=latin1_kpi)
    write_upload(inbox / "early", **NO_FILES)
    (inbox / "early" / "kpi.csv.charset").write_text("ISO-8859-1")
    options = {"settings": build_upload_settings("dense", kpi="Café")}
    missing_column_status = (
        "rejected",
        ["kpi: the header lacks Café"],
        ["Caf�", "Sales"],
    )
    assert catch_up(spark, tmp_path, **options) == {"late": missing_column_status}

    write_upload(inbox / "early", kpi=latin1_kpi)
    (inbox / "late" / "kpi.csv.charset").write_text("ISO-8859-1")
    status = catch_up(spark, tmp_path, max_files_per_batch=2, **options)
    assert status == dict.fromkeys(
        ["early", "late"], ("published", [], ["Café", "Sales"])
    )
    assert len(matrices(tmp_path)) == 2
    assert len(list(tmp_path.glob("out/progress/commits/[0-9]"))) == 3

    with pytest.raises(ValueError, match="started with other settings"):
        catch_up(spark, tmp_path)


def test_cli_follows_file_order_with_sparse_preset(spark, tmp_path, capsys):
    write_upload(tmp_path / "in" / "acme")
    write_upload(
        tmp_path / "in" / "adrift", kpi=KPI_CSV.replace("2021-01-02", "2021-02-02")
    )
    write_upload(tmp_path / "in" / "unfinished", kpi=None)
    path_args = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    main(["inbox", *path_args, "--preset", "sparse"])
    *table_lines, folder = capsys.readouterr().out.splitlines()
    assert folder == str(tmp_path / "out/matrices")
    assert matrices(tmp_path) == {"upload_id=acme.csv": EXPECTED_SPARSE_CSV}
    assert any(
        "rejected" in line and "first airing's date, 2021-01-02" in line
        for line in table_lines
    )
    assert any("unfinished" in line and "waiting" in line for line in table_lines)


def test_inbox_without_csv_files_has_no_uploads(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert catch_up(spark, tmp_path) == {}
    (tmp_path / "in" / "notes.txt").write_text("not part of any upload")
    assert catch_up(spark, tmp_path) == {}
