"""Streams over closing files that land one after another, with values worked out by hand."""

import datetime
import os

import pytest

from vintagebook.session import fresh_dir
from vintagebook.sources.store import VersionedTable
from vintagebook.streaming import jobs

LOADED = datetime.datetime(2024, 3, 1)
MARCH, APRIL = datetime.date(2024, 3, 1), datetime.date(2024, 4, 1)


def land(spark, landing, *rows):
    """Write one closing file of made-up loans: (loan, closing date, bucket, balance)."""
    raw = [(loan, "PR", "Centro", "Chatbot", "2024-01-15", close, bucket, balance, "made-up.xlsx", LOADED)
           for loan, close, bucket, balance in rows]
    spark.createDataFrame(raw, jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture
def landing(spark):
    path = fresh_dir(spark, "landing-test")
    spark.createDataFrame([], jobs.RAW_SCHEMA).write.parquet(path)
    return path


def months(spark, landing, state):
    _, store = jobs.closing_month_stream(jobs.snapshot_stream(spark, landing), state)
    found = jobs.read_closing_months(store).collect()
    return store, {r.close_month: (r.rows, float(r.balance), float(r.delinquent_30_150)) for r in found}


def test_a_restarted_stream_adds_late_rows_once(spark, landing):
    state = fresh_dir(spark, "state-test")
    land(spark, landing, (1, "2024-03-31", "031-060", "100"), (2, "2024-03-31", "000-000", "50"))
    assert months(spark, landing, state)[1] == {MARCH: (2, 150.0, 100.0)}
    land(spark, landing, (1, "2024-04-30", "000-000", "90"))
    land(spark, landing, (3, "2024-03-31", "061-090", "10"))
    expected = {MARCH: (3, 160.0, 110.0), APRIL: (1, 90.0, 0.0)}
    assert months(spark, landing, state)[1] == expected
    assert months(spark, landing, state)[1] == expected  # nothing new landed


def test_only_the_last_versions_of_a_result_stay(spark, landing):
    for loan in range(jobs.KEPT_VERSIONS + 2):
        land(spark, landing, (loan, "2024-03-31", "000-000", "1"))
    store, found = months(spark, landing, fresh_dir(spark, "state-test"))
    assert found == {MARCH: (jobs.KEPT_VERSIONS + 2, jobs.KEPT_VERSIONS + 2.0, 0.0)}
    assert len(store.versions()) == jobs.KEPT_VERSIONS


@pytest.mark.parametrize("run, read", [
    (jobs.vintage_cells_stream, jobs.read_vintage_cells),
    (jobs.closing_month_stream, jobs.read_closing_months),
    (jobs.branch_ranking_stream, jobs.read_branch_ranking),
    (jobs.upsert_stream, jobs.read_current),
])
def test_results_are_empty_before_anything_landed(spark, landing, run, read):
    _, store = run(jobs.snapshot_stream(spark, landing), fresh_dir(spark, "state-test"))
    result = read(store)
    assert result.columns and result.isEmpty()


@pytest.mark.parametrize("run, read", [
    (jobs.vintage_cells_stream, jobs.read_vintage_cells),
    (jobs.channel_volume_stream, VersionedTable.read),
    (jobs.branch_ranking_stream, jobs.read_branch_ranking),
    (jobs.upsert_stream, jobs.read_current),
])
def test_a_restart_gives_what_one_run_gives(spark, landing, run, read):
    def result(state):
        _, store = run(jobs.snapshot_stream(spark, landing), state)
        return sorted(map(tuple, read(store).collect()), key=repr)
    stopped = fresh_dir(spark, "state-test")
    land(spark, landing, (1, "2024-02-29", "031-060", "100"), (2, "2024-02-29", "000-000", "50"))
    before = result(stopped)
    land(spark, landing, (3, "2024-02-29", "061-090", "10"), (1, "2024-03-31", "000-000", "90"), (4, "2024-03-31", None, "5"))
    after = result(stopped)
    assert before and after != before and after == result(stopped) == result(fresh_dir(spark, "state-test"))


@pytest.mark.parametrize("run, read", [
    (jobs.vintage_cells_stream, jobs.read_vintage_cells),
    (jobs.closing_month_stream, jobs.read_closing_months),
    (jobs.branch_ranking_stream, jobs.read_branch_ranking),
])
def test_totals_are_kept_in_the_stored_table_alone_and_a_repeated_batch_counts_once(spark, landing, run, read):
    state = fresh_dir(spark, "state-test")
    for loan in (1, 2):
        land(spark, landing, (loan, "2024-02-29", "031-060", "100"))

    def result():
        _, store = run(jobs.snapshot_stream(spark, landing), state)
        return len(store.versions()), sorted(map(tuple, read(store).collect()), key=repr)
    versions, once = result()
    assert not os.path.exists(f"{state}/checkpoint/state")  # its files would grow with partitions, not with rows
    commits = f"{state}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):  # as if the job had died just after it wrote the last batch
        os.remove(f"{commits}/{name}")
    assert result() == (versions + 1, once)
