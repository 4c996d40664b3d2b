"""Test that streams keep exactly-once results when a micro-batch fails after writing its output."""

from datetime import date

import pytest
from pyspark.sql.streaming import DataStreamWriter
from tests.support import assert_same_rows, run_sql, sample_dir
from voltfare.plans import preprocess_sql
from voltfare.streaming import readings, sessions, streams_sql
from voltfare.streaming.running import ChangedInputError

DELIVERED_PANEL_SQL = f"""
SELECT *, received_at::DATE AS arrival_date, dense_rank() OVER (ORDER BY arrival_date) AS episode
FROM ({preprocess_sql.PREPARE_PANEL})
JOIN matrix_headers USING (grid_id) JOIN occupancy_matrix USING (sheet_id, timestamp_idx)
"""
DELIVERIES_SQL = f"""
SELECT episode, arrival_date, avg(queue_length_proxy) AS queue FROM ({DELIVERED_PANEL_SQL}) GROUP BY ALL
"""
DELIVERED_SIGNAL_SQL = f"""
SELECT episode, grid_id, hour, avg(charger_util_rate) AS mean_predicted_util,
    coalesce(sum(volume), 0) AS total_volume
FROM ({DELIVERED_PANEL_SQL}) WHERE hour IS NOT NULL AND charger_count IS NOT NULL GROUP BY ALL
"""


@pytest.fixture
def batches(monkeypatch):
    """Record processed batch IDs and fail the second batch once, before Spark commits it."""
    batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            batch_ids.append(batch_id)
            if len(batch_ids) == 2:
                raise RuntimeError("staged failure")

        return original_foreach_batch(writer, process_then_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
    return batch_ids


@pytest.mark.parametrize(
    "job",
    [
        sessions.stream_session_ingest,
        sessions.stream_station_queue,
        readings.stream_panel_alignment,
        readings.stream_rolling_volume,
        readings.stream_district_utilization,
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, out_dir, batches, job):
    with pytest.raises(Exception, match="staged failure"):
        job(spark, odd_dir, out_dir, deliveries=4)
    result_df = job(spark, odd_dir, out_dir, deliveries=4)
    assert batches == [0, 1, 1, 2, 3]
    assert_same_rows(
        result_df, run_sql(getattr(streams_sql, job.__name__.upper()), odd_dir)
    )


def test_rejects_changed_input_for_existing_output_dir(spark, odd_dir, out_dir):
    first_result = sessions.stream_session_ingest(
        spark, odd_dir, out_dir, deliveries=1
    ).toArrow()
    with pytest.raises(ChangedInputError):
        sessions.stream_session_ingest(
            spark, sample_dir("sf0.001"), out_dir, deliveries=1
        )
    assert_same_rows(
        sessions.stream_session_ingest(spark, odd_dir, out_dir, deliveries=1),
        first_result,
    )
