"""Many small files are read by a few tasks rather than one task per file."""

from mixprep.sources.upload_folders import read_upload_files
from tests.small_campaign import UPLOAD_FILES, write_upload
from tests.support import tasks_by_stage


def test_many_folders_are_listed_and_read_by_a_few_tasks(spark, tmp_path):
    for upload in range(300):
        write_upload(tmp_path / str(upload))
    with tasks_by_stage(spark) as task_counts:
        lines_df = read_upload_files(spark, str(tmp_path)).lines
    assert max(task_counts) <= 16
    assert lines_df.count() == 300 * sum(
        len(text.splitlines()) for text in UPLOAD_FILES.values()
    )


def test_folders_without_gzip_files_are_listed_once(spark, tmp_path, monkeypatch):
    write_upload(tmp_path / "acme")
    (tmp_path / "acme" / "media.csv").write_text(UPLOAD_FILES["vehicles"])
    monkeypatch.setattr(type(spark.read), "load", None)
    problems_df = read_upload_files(spark, str(tmp_path)).problems
    assert problems_df.drop("reason").collect() == [("acme", "vehicles")]
