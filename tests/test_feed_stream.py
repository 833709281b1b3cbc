"""The cleaning stream's handling of one micro-batch."""

from __future__ import annotations

from spendwatch.sources import feed
from spendwatch.streaming import feed_stream
from tests.test_file_judging import feed_of


def test_a_micro_batch_works_out_file_status_and_clean_rows_once(spark, scratch, monkeypatch):
    big = "2000"
    files = {
        "a": [("T1", big), ("T1", "1"), (None, big), (None, "5"), ("T2", None)],
        "unparsable": [("T3", big), ("T4", "x")],
        "b": [("T1", big), ("T3", big), (None, big)],
    }
    card_feed, feed_files = feed_of(spark, files)
    card_feed = card_feed.replace("nacional", "internacional", "tipo_comercio")
    paths = feed_stream.FeedStreamPaths(
        *(f"{scratch}/{name}" for name in ("landing", "feed_files", "output", "checkpoint", "rejected", "unusual"))
    )
    feed_files.write.parquet(paths.feed_files)
    feed_stream.ensure_folder(spark, paths.rejected, feed_stream.REJECT_SCHEMA)
    for path in (paths.output, paths.unusual):
        feed_stream.ensure_folder(spark, path, feed_stream.CLEAN_SCHEMA)

    status, cached = [], []
    file_info, process = feed.file_info, feed_stream._process
    monkeypatch.setattr(feed, "file_info", lambda *tables: status.append(tables) or file_info(*tables))

    def watched(kept, *rest):
        process(kept, *rest)
        cached.extend(rows.columns for rows in kept)

    monkeypatch.setattr(feed_stream, "_process", watched)
    for batch_id in (0, 0):
        feed_stream.process_batch(card_feed, batch_id, paths)
        written = [
            sorted((r.feed_file, r.line_no) for r in spark.read.parquet(path).collect()) for path in (paths.output, paths.unusual)
        ]
        assert written == [[("a", 2), ("a", 4), ("a", 6), ("b", 3)], [("a", 2), ("a", 4), ("b", 3)]]
        assert [r.file_name for r in spark.read.parquet(paths.rejected).collect()] == ["unparsable"]
    assert len(status) == 2 and cached.count(feed_stream.CLEAN_SCHEMA.names) == 2
