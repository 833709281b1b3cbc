"""Reports that jobs write beside their result."""

from __future__ import annotations

import pytest

from spendwatch import jobs


def test_rejected_files_and_violating_rows_are_reported(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "run_folder", lambda _, name: str(tmp_path / name))
    jobs.csv_scan(spark, small_dir)
    reported = {r.file_name for r in spark.read.parquet(str(tmp_path / "rejected-files")).collect()}
    assert reported and reported == {r.feed_file for r in jobs.parse_errors(spark, small_dir).collect()}
    jobs.load_transactions(spark, small_dir)
    violations = spark.read.parquet(str(tmp_path / "load-violations"))
    assert violations.count() >= jobs.key_conflicts(spark, small_dir).count() > 0


@pytest.mark.parametrize("job, folder, figure", [
    (jobs.clean_transactions, "clean-figures", "duplicates_removed"),
    (jobs.clean_csv_folder, "clean-csv-figures", "duplicates_removed"),
    (jobs.retry_load_skip_existing, "retry-figures", "rows_skipped"),
    (jobs.daily_fraud_run, "daily-figures", "rows_read"),
])
def test_jobs_write_their_figures(spark, small_dir, tmp_path, monkeypatch, job, folder, figure):
    monkeypatch.setattr(jobs, "run_folder", lambda _, name: str(tmp_path / name))
    job(spark, small_dir)
    found = {r.figure: r.value for r in spark.read.parquet(str(tmp_path / folder)).collect()}
    assert int(found[figure]) > 0
