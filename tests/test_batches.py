"""Sinks keep earlier batches, and streams read tables made of many files."""
from wearlytics.operators.ledger import file_ledger
from wearlytics.sources.landing import read_upload_dir
from wearlytics.sources.tables import load


def test_empty_uploads_are_quarantined(spark, tmp_path):
    (tmp_path / "u1_RrInterval_1.json").write_text("{}")
    (tmp_path / "u1_RrInterval_2.json").touch()
    (tmp_path / "notes.txt").touch()
    rows = file_ledger(read_upload_dir(spark, str(tmp_path))).collect()
    assert sorted((r.file_name, r.reason) for r in rows) == [("u1_RrInterval_1.json", "missing_field"), ("u1_RrInterval_2.json", "unreadable")]
