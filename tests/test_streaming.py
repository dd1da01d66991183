"""Streams equal their batch forms, across micro-batches, restarts and replayed epochs."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stratus.operators.analytics import LATEST_COLUMNS, latest_by_city
from stratus.operators.maintenance import dedupe_observations
from stratus.operators.reliability import distinct_fetches
from stratus.plans import runs
from stratus.schemas import LANDING_DDL, OBSERVATION_DDL
from stratus.sources.tables import read_table, stream_parquet
from stratus.streaming.dedupe import start_dedupe_observations, stream_deduped
from stratus.streaming.ingest import current_conditions, start_incremental_ingest, stream_observations
from stratus.streaming.latest import start_latest_conditions
from stratus.streaming.reliability import hourly_counts, start_fetch_reliability, stream_reliability
from stratus.sources.versioned import read_current
from tests.compare import normalised, spark_rows
from tests.rows import utc

AS_OF = utc(2025, 6, 30, 12)


def _split(table_path: str, key: str, parts: int, copies_from_first: int = 0):
    """Split a Parquet table into ``parts`` files ordered by ``key``; the last file also
    repeats the first rows of the first file (landed again later)."""
    t = pq.read_table(table_path)
    t = t.take(pc.sort_indices(t, sort_keys=[(key, "ascending")]))
    size = -(-t.num_rows // parts)
    chunks = [t.slice(i * size, size) for i in range(parts)]
    if copies_from_first:
        import pyarrow as pa

        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, copies_from_first)])
    return chunks


def _feed(folder: str, chunks, start: int, stop: int):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _drop_last_commit(checkpoint: str):
    """Forget the last committed epoch, as if the run stopped after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(a, b):
    assert a.columns == b.columns
    assert normalised(spark_rows(a)[1]) == normalised(spark_rows(b)[1])


@pytest.fixture()
def landing_chunks(sf001):
    return _split(os.path.join(sf001, "api_responses.parquet"), "response_id", 4, copies_from_first=25)


def test_incremental_ingest_with_restart_and_replay_equals_batch(spark, sf001, scratch, landing_chunks):
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    locs = runs.locations_or_default(spark, sf001)

    def run():
        q = start_incremental_ingest(spark, stream_parquet(spark, folder, LANDING_DDL, 1), locs, root,
                                     ckpt, AS_OF, keep_current=True)
        q.awaitTermination()

    _feed(folder, landing_chunks, 0, 2)
    run()
    _feed(folder, landing_chunks, 2, 4)
    run()
    _drop_last_commit(ckpt)
    run()
    got = stream_observations(spark, root)
    assert got.count() == got.select("response_id").distinct().count()
    _same(got, runs.hourly_weather_ingest(spark, sf001))
    latest_cols = LATEST_COLUMNS
    expected_current = latest_by_city(runs.load_observations(spark, sf001), latest_cols + ["response_id"],
                                      tie="response_id").select(*latest_cols)
    _same(current_conditions(spark, root).select(*latest_cols), expected_current)


def test_latest_conditions_stream_with_restart_equals_batch(spark, sf001, scratch):
    chunks = _split(os.path.join(sf001, "weather_data.parquet"), "timestamp_utc", 3)
    folder, table, ckpt = f"{scratch}/obs", f"{scratch}/current", f"{scratch}/ckpt"
    # Feed the newest rows first, so arrival order differs from time order.
    chunks = chunks[::-1]
    _feed(folder, chunks, 0, 1)
    start_latest_conditions(spark, stream_parquet(spark, folder, OBSERVATION_DDL, 1), table, ckpt).awaitTermination()
    _feed(folder, chunks, 1, 3)
    start_latest_conditions(spark, stream_parquet(spark, folder, OBSERVATION_DDL, 1), table, ckpt).awaitTermination()
    got = read_current(spark, table, OBSERVATION_DDL).select(*LATEST_COLUMNS)
    _same(got, latest_by_city(read_table(spark, sf001, "weather_data")))


def test_dedupe_stream_keeps_first_arrivals(spark, sf001, scratch):
    chunks = _split(os.path.join(sf001, "weather_data.parquet"), "id", 4)
    folder, root, ckpt = f"{scratch}/obs", f"{scratch}/kept", f"{scratch}/ckpt"
    _feed(folder, chunks, 0, 2)
    start_dedupe_observations(spark, stream_parquet(spark, folder, OBSERVATION_DDL, 1), root, ckpt).awaitTermination()
    _feed(folder, chunks, 2, 4)
    start_dedupe_observations(spark, stream_parquet(spark, folder, OBSERVATION_DDL, 1), root, ckpt).awaitTermination()
    _drop_last_commit(ckpt)
    start_dedupe_observations(spark, stream_parquet(spark, folder, OBSERVATION_DDL, 1), root, ckpt).awaitTermination()
    _same(stream_deduped(spark, root), dedupe_observations(read_table(spark, sf001, "weather_data")))


def test_reliability_stream_counts_copies_once(spark, sf001, scratch, landing_chunks):
    folder, root, ckpt = f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/ckpt"
    _feed(folder, landing_chunks, 0, 3)
    start_fetch_reliability(spark, stream_parquet(spark, folder, LANDING_DDL, 1), root, ckpt).awaitTermination()
    _feed(folder, landing_chunks, 3, 4)
    start_fetch_reliability(spark, stream_parquet(spark, folder, LANDING_DDL, 1), root, ckpt).awaitTermination()
    expected = hourly_counts(distinct_fetches(read_table(spark, sf001, "api_responses")))
    _same(stream_reliability(spark, root).select("city_key", "window_start", "requests", "failures"),
          expected.select("city_key", "window_start", "requests", "failures"))
