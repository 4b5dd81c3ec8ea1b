"""Test CSV upload folders: per-file charsets, and errors that reject only the affected upload.

The corrupt bytes in these files are synthetic test data.
"""

import gzip
import json

import pytest

from mixprep.cli import main
from mixprep.functions.csv_fields import decode_line, escaped_as_utf8
from mixprep.plans.uploads.configured import transform_configured_folders
from mixprep.plans.uploads.loading import load_kpi_csv, read_load_result
from mixprep.plans.uploads.matrices import (
    transform_upload_folders,
    build_upload_settings,
)
from mixprep.plans.uploads.validation import aggregate_records_by_day
from mixprep.session import materialize
from mixprep.sources import uploads
from mixprep.sources.published import read_published
from mixprep.sources.upload_folders import CHARSETS, FILE_NAMES, read_upload_files
from tests import small_campaign
from tests.small_campaign import strip_log_columns, write_upload
from tests.support import read_index, rows_of, session_settings, write_tables

# Upload ID -> (declared charset, raw KPI header bytes, expected column names).
HEADER_ENCODING_CASES = {
    1: ("UTF-8", b"Caf\xc3\xa9,stray \xff", ["Café", "stray_�"]),
    2: ("ISO-8859-1", b"Caf\xe9,\xa3", ["Café", "£"]),
    3: ("ISO-8859-1", b"Caf\xc3\xa9,x", ["CafÃ©", "x"]),
    4: ("UTF-8", b"Caf\xe9,x", ["Caf�", "x"]),
}


@pytest.fixture
def mixed_charsets(tmp_path):
    """Write uploads whose headers cannot all be decoded correctly by charset auto-detection."""
    for upload, (charset, header_bytes, (kpi_name, _)) in HEADER_ENCODING_CASES.items():
        folder = tmp_path / "in" / str(upload)
        write_upload(
            folder,
            kpi=small_campaign.KPI_CSV.encode().replace(b"Sales,Visits", header_bytes),
        )
        (folder / "kpi.csv.charset").write_text(charset)
        (folder / "config.json").write_text(json.dumps({"dependentVariable": kpi_name}))
    return tmp_path / "in"


def test_headers_decoded_with_declared_charsets_match_load_job(
    spark, mixed_charsets, tmp_path
):
    lines = [
        dict(
            upload_id=upload,
            file_kind="kpi",
            line_no=i,
            file_charset=charset,
            line_bytes=line,
        )
        for upload, (charset, _, _) in HEADER_ENCODING_CASES.items()
        for i, line in enumerate(
            (mixed_charsets / f"{upload}/kpi.csv").read_bytes().splitlines()
        )
    ]
    loaded_df = load_kpi_csv(spark, write_tables(tmp_path, upload_lines=lines))
    expected = {
        (upload, name)
        for upload, (_, _, names) in HEADER_ENCODING_CASES.items()
        for name in names
    }
    assert (
        set(map(tuple, loaded_df.select("upload_id", "kpi_name").collect())) == expected
    )

    headers = uploads.file_headers(
        read_upload_files(spark, str(mixed_charsets), None).lines
    )
    kpi_headers = headers.filter("file_kind = 'kpi'").collect()
    assert {
        (int(row.upload_id), name) for row in kpi_headers for name in row.headings[1:]
    } == expected


def test_config_selects_kpi_column_in_any_declared_charset(
    spark, mixed_charsets, tmp_path
):
    matrix = transform_configured_folders(
        spark, str(mixed_charsets), str(tmp_path / "out")
    )
    actual = matrix.groupBy("upload_id", "kpi_name").sum("kpi_raw").collect()
    assert sorted(actual) == [
        (str(upload), HEADER_ENCODING_CASES[upload][2][0], 170)
        for upload in HEADER_ENCODING_CASES
    ]


def test_charset_is_resolved_per_file(spark, tmp_path):
    write_upload(tmp_path / "acme")
    (tmp_path / "acme" / "airings.csv.charset").write_bytes(
        b"\xef\xbb\xbf Latin-1\r\n\r\n"
    )
    (tmp_path / "acme" / "KPIDATA.csv.charset").write_text(
        "for a file that is not there"
    )
    write_upload(tmp_path / "bolt", naming=2)
    (tmp_path / "bolt" / "media.csv.charset").write_text("iso_8859_1")
    lines, errors = read_upload_files(spark, str(tmp_path))
    latin1_groups = lines.filter("file_charset != 'UTF-8'").groupBy(
        *uploads.FILE_KEYS, "file_charset"
    )
    assert sorted(latin1_groups.count().collect()) == [
        ("acme", "airings", "ISO-8859-1", 15),
        ("bolt", "vehicles", "ISO-8859-1", 5),
    ]
    assert errors.isEmpty()


@pytest.mark.parametrize("default", CHARSETS)
def test_byte_decoding_matches_python(spark, tmp_path, default):
    content = bytes(range(0x20, 0x100)).replace(b"\\", b"\\\\") + "é€".encode()
    for name in ("undeclared", *CHARSETS):
        write_upload(tmp_path / name, kpi=content, airings=None, vehicles=None)
    for name in CHARSETS:
        (tmp_path / name / "kpi.csv.charset").write_text(name)
    lines = read_upload_files(spark, str(tmp_path), default).lines
    actual = lines.select(
        "upload_id", decode_line(lines.line_bytes, lines.file_charset)
    ).collect()
    expected = {name: content.decode(name, "replace") for name in CHARSETS}
    assert dict(actual) == expected | {"undeclared": expected[default]}


def test_backslash_escape_decoding_matches_python(spark):
    code_points = [*range(0x180), 0x20AC, 0xD7FF, 0xFEFF, 0xFFFE, 0x1F600, 0x10FFFF]
    valid_lines = [
        "".join(map(chr, code_points)).encode("unicode_escape"),
        b"",
        b"Caf\xe9 \\\\xe9",
    ]
    valid_lines.append(rb"\a\b\f\v\'\" \0\60\3518 \xE9\u00E9a")
    expected = {line: line.decode("unicode_escape") for line in valid_lines} | {
        rb"\ud83d\uDE00": "😀",
        rb"\ude00\ud83d \U00110000\Uffffffff": "�� ��",
        b"C:\\Users\\xy\\u12\\8\\N{BULLET}\\\x85\\": "C:\\Users\\xy\\u12\\8\\N{BULLET}\\\x85\\",
    }
    lines = spark.createDataFrame(zip(expected), "line binary")
    decoded_df = lines.select("line", escaped_as_utf8(lines.line).cast("string"))
    assert dict(decoded_df.collect()) == expected


def test_reads_gzip_files_and_rejects_only_invalid_uploads(spark, tmp_path):
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    compressed = {
        kind: gzip.compress(text.encode())
        for kind, text in small_campaign.UPLOAD_FILES.items()
    }
    corrupt = {
        "airings": compressed["airings"][:-20],
        "kpi": compressed["kpi"][:-8] + bytes(4) + compressed["kpi"][-4:],
        "vehicles": small_campaign.VEHICLES_CSV.encode(),
    }
    for upload in ("café 50%+", "both", *corrupt):
        (input_dir / upload).mkdir(parents=True)
        for kind in compressed:
            content = (corrupt if kind == upload else compressed)[kind]
            (input_dir / upload / f"{kind}.csv.gz").write_bytes(content)
    write_upload(input_dir / "both", airings=None, vehicles=None)
    write_upload(input_dir / "bare", kpi=small_campaign.KPI_CSV.replace("\n", "\r"))
    transform_upload_folders(
        spark, str(input_dir), build_upload_settings("dense"), str(output)
    )

    assert set(map(tuple, read_published(spark, output / "rejected").collect())) == {
        *((kind, kind, "the compressed file is damaged") for kind in corrupt),
        (
            "both",
            "kpi",
            "there are several such files, among them kpi.csv and kpi.csv.gz",
        ),
        ("bare", "kpi", "its lines end in CR alone, not in LF or CR LF"),
    }
    ((upload, file),) = read_index(output / "matrices")[
        ["upload_id", "file"]
    ].to_numpy()
    assert upload == "café 50%+"
    assert (
        strip_log_columns(output / "matrices" / file)
        == small_campaign.EXPECTED_DENSE_CSV
    )


def test_compressed_files_preserve_line_numbers_bytes_and_charset(spark, tmp_path):
    lines = [
        b"caf\xe9 %0200d" % line_no if line_no % 7 else b""
        for line_no in range(1, 3001)
    ]
    (tmp_path / "airings.csv.gz").write_bytes(gzip.compress(b"\r\n".join(lines)))
    (tmp_path / "kpi.csv").mkdir()
    (tmp_path / "kpi.csv/part-0.gz").write_bytes(
        gzip.compress(b"\n".join(lines[:2000]))
    )
    (tmp_path / "kpi.csv/part-1").write_bytes(b"\n".join(lines[2000:]))
    for kind in ("airings", "kpi"):
        (tmp_path / f"{kind}.csv.charset").write_text("latin1")
    actual = read_upload_files(spark, str(tmp_path)).lines.drop("upload_id").collect()
    assert sorted(actual) == [
        (kind, line_no, "ISO-8859-1", line)
        for kind in ("airings", "kpi")
        for line_no, line in enumerate(lines, 1)
    ]


def test_parses_each_file_kind_with_its_own_schema_in_single_scan(spark, tmp_path):
    write_upload(
        tmp_path,
        airings="Date,Airing_Date,VOD_Spend\nsoon,2021-01-02,much",
        kpi="Date,Impressions,Airing_Date\n2021-01-03,0.5,7",
        vehicles="Airing_Date,Date,Airing_Cost\n2020-01-01,2021-01-04,free",
    )
    lines = read_upload_files(spark, str(tmp_path)).lines
    daily_df = aggregate_records_by_day(lines, materialize(uploads.file_headers(lines)))
    assert (
        daily_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )
    actual = sorted(
        (row.file_kind, row.date.day, row.bad_count) for row in daily_df.collect()
    )
    assert actual == [("airings", 2, 0), ("kpi", 3, 0), ("vehicles", 4, 0)]


def test_impressions_beyond_int64_are_exact_and_do_not_fail_other_uploads(
    spark, tmp_path
):
    max_int64 = 2**63 - 1
    write_upload(tmp_path / "in" / "good")
    write_upload(
        tmp_path / "in" / "huge",
        airings=small_campaign.AIRINGS_CSV
        + f"2021-01-08,1,1,{max_int64},0,0,Network,30\n" * 2,
        vehicles=small_campaign.VEHICLES_CSV
        + f"2021-01-08,0,{max_int64},0,0,0,0,0,0\n",
    )
    settings = build_upload_settings("dense", measure="impressions")
    matrix = transform_upload_folders(
        spark, str(tmp_path / "in"), settings, str(tmp_path / "out")
    )
    last_day = matrix.filter("date = '2021-01-08'").select(
        "upload_id", "national_raw", "vod_raw"
    )
    assert sorted(last_day.collect()) == [
        ("good", 0, 0),
        ("huge", 2 * max_int64, max_int64),
    ]


@pytest.mark.parametrize(
    "configured", [False, True], ids=["one setting", "own configs"]
)
def test_conflicting_files_reject_only_their_upload(spark, tmp_path, configured):
    input_dir = tmp_path / "in"
    output = tmp_path / "out"
    for name in ("good", "unknown", "torn", "east/twin", *FILE_NAMES):
        write_upload(input_dir / name)
    for kind, names in FILE_NAMES.items():
        (input_dir / kind / names[1]).write_text(small_campaign.UPLOAD_FILES[kind])
    write_upload(input_dir / "west/twin", airings=None, vehicles=None)
    (input_dir / "unknown" / "vehicles.csv.charset").write_text("EBCDIC")
    (input_dir / "torn" / "airings.csv.charset").write_text("UTF-8\nlatin1\n")

    if configured:
        transform_configured_folders(spark, str(input_dir), str(output))
    else:
        transform_upload_folders(
            spark, str(input_dir), build_upload_settings("dense"), str(output)
        )

    format_conflict = "there are several such files, among them {} and {}".format
    rejected = read_published(spark, output / "rejected").filter(
        "file_kind != 'config'"
    )
    assert set(map(tuple, rejected.collect())) == {
        *(
            (kind, kind, format_conflict(*sorted(names[:2])))
            for kind, names in FILE_NAMES.items()
        ),
        ("twin", "kpi", format_conflict("kpi.csv", "kpi.csv")),
        ("unknown", "vehicles", "the declared charset is unknown: ebcdic"),
        ("torn", "airings", "several charsets are declared"),
    }
    ((upload, file),) = read_index(output / "matrices")[
        ["upload_id", "file"]
    ].to_numpy()
    assert upload == "good"
    assert (
        configured
        or strip_log_columns(output / "matrices" / file)
        == small_campaign.EXPECTED_DENSE_CSV
    )


def test_check_command_reports_charset_mismatches(
    spark, mixed_charsets, tmp_path, capsys
):
    mixed_csv = (
        small_campaign.AIRINGS_CSV.encode()
        .replace(b"PI", b"\xc3\xa9")
        .replace(b"VOD", b"\xe9")
    )
    (mixed_charsets / "2" / "airings.csv").write_bytes(mixed_csv)
    for naming in (0, 1):
        write_upload(mixed_charsets / "5", naming, airings=None, kpi=None)
    main(["check", "--input", str(mixed_charsets), "--output", str(tmp_path / "out")])

    assert "there are several such files" in capsys.readouterr().out
    checks = {row[:2]: row for row in read_published(spark, tmp_path / "out").collect()}
    findings = {file_key: row.charset_finding for file_key, row in checks.items()}
    assert {
        file_key: finding
        for file_key, finding in findings.items()
        if finding != "ascii"
    } == {
        ("2", "airings"): "mixed",
        ("2", "kpi"): "consistent",
        **{(upload, "kpi"): "wrong_charset" for upload in "134"},
        **{("5", kind): None for kind in FILE_NAMES},
    }
    assert [checks["5", kind].present for kind in FILE_NAMES] == [False, False, True]


def test_load_command_skips_only_conflicting_files(spark, tmp_path, capsys):
    accented_csv = small_campaign.AIRINGS_CSV.replace("Network", "Télé")
    write_upload(tmp_path / "in" / "acme", airings=accented_csv.encode("latin-1"))
    (tmp_path / "in" / "acme" / "airings.csv.charset").write_text("latin1")
    (tmp_path / "in" / "acme" / "media.csv").write_text(small_campaign.VEHICLES_CSV)
    write_upload(tmp_path / "in" / "bolt", airings=accented_csv)
    main(["load", "--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")])

    assert "media.csv and vehicles.csv" in capsys.readouterr().out
    airings, kpi, vehicles = (
        read_load_result(spark, tmp_path / "out" / k).table for k in FILE_NAMES
    )
    tables = airings.filter("placement_type = 'Télé'"), kpi, vehicles
    counts = [dict(table.groupBy("upload_id").count().collect()) for table in tables]
    assert counts == [{"acme": 6, "bolt": 6}, {"acme": 16, "bolt": 16}, {"bolt": 16}]


def test_preserves_line_numbers_and_bytes_across_input_splits(spark, tmp_path):
    lines = [
        b"caf\xe9 %d" % line_no if line_no % 7 else b"" for line_no in range(1, 3001)
    ]
    (tmp_path / "kpi.csv").write_bytes(b"\r\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = rows_of(read_upload_files(spark, str(tmp_path), "ISO-8859-1").lines)
    assert sorted((row["line_no"], row["line_bytes"]) for row in rows) == list(
        enumerate(lines, 1)
    )


def test_unselected_files_are_never_opened(spark, tmp_path):
    write_upload(tmp_path / "a b")
    # This part file has a .deflate extension but is not compressed, so any read of it would fail.
    (tmp_path / "c" / "kpi.csv").mkdir(parents=True)
    (tmp_path / "c" / "kpi.csv" / "part-0.deflate").write_text("Date,Sales")
    lines, _ = read_upload_files(
        spark, str(tmp_path), only=[("a b", "kpi"), ("c", "airings")]
    )
    assert lines.groupBy(*uploads.FILE_KEYS).count().collect() == [("a b", "kpi", 9)]


def test_rejects_unknown_default_charset(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown charset"):
        read_upload_files(spark, str(tmp_path), "UTF-16")
