"""Tests for streaming backlogs too large to process in the scan tasks alone."""

import pyarrow.parquet as pq

from spendlens.streaming import ingest
from tests.comparison import assert_rows
from tests.inputs import add_parquet_file
from tests.test_sieve import NO_BROADCAST_CONFIG


def test_large_single_day_batch_is_deduplicated_with_bounded_task_size(
    spark, configure, tmp_path, output_dir, monkeypatch
):
    def append_and_ingest(*counts_by_date_text: tuple[str, range]):
        rows = [
            {"date_text": text, "billable_impressions": n}
            for text, counts in counts_by_date_text
            for n in counts
        ]
        add_parquet_file(tmp_path, "verification_daily", rows)
        return ingest.stream_verification_dedup(
            spark, str(tmp_path), output_dir
        ).select("billable_impressions")

    configure(NO_BROADCAST_CONFIG)
    monkeypatch.setattr(ingest, "_ROWS_PER_TASK", 500)
    assert_rows(
        append_and_ingest(
            ("10/1/17", range(3000)), ("10-01-2017", range(50)), ("soon", range(5))
        ),
        zip(range(3000)),
    )
    assert_rows(append_and_ingest(("10/01/17", range(2900, 5000))), zip(range(5000)))
    files = output_dir.glob("stream_verification_dedup/table/*/*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 1000
