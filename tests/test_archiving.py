"""Tests for ingesting files into the bronze archive. All records are synthetic."""

from datetime import datetime

import pytest

from bankstrata.feeds import BRANCHES, LOANS
from bankstrata.plans.bronze.archiving import (
    archive_feeds,
    list_archived_uploads,
    snapshot_raw_files,
)
from bankstrata.sources.archive import read_archive
from bankstrata.sources.filesystem import Folder
from tests.archives import AUTUMN, SPRING, csv_text, write_file
from tests.compare import assert_rows_equal

# Both UTC timestamps map to 01:30 in the session time zone, during the DST fall-back transition.
FIRST = datetime(2024, 11, 3, 8, 30, 0, 1000)
SECOND = datetime(2024, 11, 3, 9, 30, 0, 1000)


@pytest.mark.parametrize("renames", [True, False])
def test_archives_each_upload_once_with_raw_values_and_utc_timestamp(
    spark, tmp_path, monkeypatch, renames
):
    monkeypatch.setattr(Folder, "renames_atomically", lambda _: renames)
    bronze_dir = tmp_path / "bronze"
    archive_dir = f"{tmp_path}/archive"
    path = "branches/week 1/a.csv"
    for landed_at, line in [(FIRST, "B1, old "), (SECOND, ",new")]:
        write_file(bronze_dir / path, csv_text(BRANCHES, line, line), landed_at)
        archive_feeds(spark, str(bronze_dir), archive_dir, landed_at)
    rerun_reports = archive_feeds(spark, str(bronze_dir), archive_dir)

    assert {report.row_count for report in rerun_reports} == {0}
    expected = [
        ("B1", " old ", None, None, path, FIRST),
        (None, "new", None, None, path, SECOND),
    ]
    assert_rows_equal(read_archive(spark, archive_dir, BRANCHES), expected * 2)
    assert_rows_equal(
        list_archived_uploads(spark, archive_dir),
        [("bank_branches", path, landed_at, 2) for landed_at in (FIRST, SECOND)],
    )
    assert read_archive(spark, archive_dir, LOANS).isEmpty()


def test_snapshot_stores_new_files_verbatim(spark, tmp_path):
    files = {
        "loans/a b.csv": "\ufeffLoan_id\r\n\r\né\n",
        "loans/empty.csv": "",
        "_notes.txt": "x",
    }
    for path, content in files.items():
        write_file(tmp_path / "bronze" / path, content, AUTUMN)
        write_file(tmp_path / "bronze/old" / path, content, SPRING)
    snapshot = snapshot_raw_files(
        spark, f"{tmp_path}/bronze", f"{tmp_path}/archive", after=SPRING
    )
    assert_rows_equal(
        snapshot.drop("file_id"),
        [(path, AUTUMN, content) for path, content in files.items()],
    )
