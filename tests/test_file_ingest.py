from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from clerkwork.operators.frames import create_empty_df
from clerkwork.operators.ingest.ledger import FAILURE_EVENTS, get_completed_loads
from clerkwork.operators.ingest.lookback import Lookback
from clerkwork.plans.file_ingest import (
    FileIngest,
    get_lock_folder,
    preview_ingest,
    recover_ledger,
    stage_files,
)
from clerkwork.queries import ingest, ingest_sql
from clerkwork.runtime.lock import RunInProgress, exclusive_run
from clerkwork.sinks.outbox import Outbox
from clerkwork.sources.catalog import scan_table, table_schema
from clerkwork.sources.file_feeds import RemoteFeed, TableFeed, folder_feed
from clerkwork.sources.ledgers import DatabaseLedger, StoredLedger
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.faults import crash_before_publishing
from tests.support.tables import read_rows, table

RUN_TS = datetime(2024, 3, 1, 6)
NEXT_RUN_TS = datetime(2024, 3, 1, 18)

# Assumes a cutoff of 2024-01-01 and a completed load of a_20240102.zip in the ledger.
EXPECTED_OUTCOMES = {
    "a_20240101.txt": "landed",
    "a_20231231.txt": None,
    "a_20240102.txt": None,
    "a_20240103.txt": "landed",
    "a_20240103.csv.gz": "landed",
    "_é 20990101:%20.txt": "landed",
    "b.20240201.txt": "landed",
    "b.20200101.txt": "landed",
    "broken_20240105.txt": "failed",
    "notes.txt": "bad_name",
    "a_20241399.txt": "bad_name",
    "../a_20240106.txt": None,
}
EXPECTED_LANDED_FILES = {
    name: name.encode()
    for name, outcome in EXPECTED_OUTCOMES.items()
    if outcome == "landed"
}
PREVIOUS_LOAD_EVENT = {
    "job_id": 1,
    "seq": 7,
    "run_id": 1,
    "process": "file_pull",
    "entity": "job",
    "event": "completed",
}
PREVIOUS_LOAD_EVENT |= {
    "file_name": "a_20240102.zip",
    "file_date": date(2024, 1, 2),
    "event_ts": datetime(2024, 1, 3),
}


@pytest.fixture
def job(spark, tmp_path) -> FileIngest:
    files = [
        {
            "file_name": name,
            "source_year": 2024,
            "source_month": 1,
            "published_at": RUN_TS,
        }
        | {"content": None if outcome == "failed" else name.encode()}
        for name, outcome in EXPECTED_OUTCOMES.items()
    ]
    return FileIngest(
        spark,
        feed=TableFeed(table(spark, "source_files", files * 2)),
        ledger=StoredLedger(
            spark,
            f"{tmp_path}/ledger",
            earlier=table(spark, "ingest_ledger", [PREVIOUS_LOAD_EVENT]),
        ),
        outbox=Outbox(spark, f"{tmp_path}/outbox"),
        target_folder=f"{tmp_path}/target",
        work_folder=f"{tmp_path}/work",
    )


def read_landed_files(job: FileIngest) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in Path(job.target_folder).iterdir()
        if path.is_file()
    }


def get_modification_times(job: FileIngest) -> dict[str, int]:
    return {
        path.name: path.stat().st_mtime_ns for path in Path(job.target_folder).iterdir()
    }


def assert_each_file_loaded_once(job: FileIngest) -> None:
    events_df = job.ledger.read()
    assert read_landed_files(job) == EXPECTED_LANDED_FILES
    assert_rows(
        get_completed_loads(events_df).select("file_name"),
        zip([*EXPECTED_LANDED_FILES, PREVIOUS_LOAD_EVENT["file_name"]]),
    )
    assert events_df.groupBy("job_id", "seq").count().filter("count > 1").isEmpty()


def test_lookback_spans_three_or_four_months():
    assert Lookback(date(2024, 3, 1)).months == [
        date(2024, 3, 1),
        date(2024, 2, 1),
        date(2024, 1, 1),
    ]
    assert Lookback(date(2023, 3, 1)).months[2:] == [
        date(2023, 1, 1),
        date(2022, 12, 1),
    ]


def test_loads_new_files_once_and_retries_failures(job):
    for _ in range(2):
        outcomes_df = job.run(RUN_TS).outcomes.select("file_name", "outcome")
        assert_rows(
            outcomes_df,
            [(name, outcome) for name, outcome in EXPECTED_OUTCOMES.items() if outcome],
        )
    assert_rows(
        job.run(NEXT_RUN_TS).events.select("file_name").distinct(),
        [("broken_20240105.txt",)],
    )
    assert_each_file_loaded_once(job)
    summaries_df = (
        job.outbox.read().filter("kind = 'summary'").select("message", "created_at")
    )
    assert_rows(
        summaries_df,
        [("6 landed, 3 not landed", RUN_TS), ("0 landed, 3 not landed", NEXT_RUN_TS)],
    )


@pytest.mark.parametrize(
    "restart_ts", [RUN_TS, NEXT_RUN_TS], ids=["retried", "next_run"]
)
@pytest.mark.parametrize(
    "step", ["runs/run=", "ledger/run=file_ingest-"], ids=["report", "ledger"]
)
def test_restart_after_crash_is_idempotent(job, step, restart_ts):
    with crash_before_publishing(f"{step}20240301060000"):
        job.run(RUN_TS)
    assert get_completed_loads(job.ledger.read()).count() == 1
    mtimes_before_restart = get_modification_times(job)
    job.run(restart_ts)
    assert get_modification_times(job) == mtimes_before_restart
    assert_each_file_loaded_once(job)


def test_failed_write_is_not_recorded_as_loaded(job):
    Path(job.target_folder, "a_20240101.txt", "in the way").mkdir(parents=True)
    report = job.run(RUN_TS)
    failed_file_filter = "file_name = 'a_20240101.txt'"
    assert_rows(
        report.outcomes.filter(failed_file_filter).select("outcome", "size_bytes"),
        [("failed", None)],
    )
    assert_rows(
        report.events.filter(failed_file_filter)
        .filter("seq > 2")
        .select("entity", "event"),
        FAILURE_EVENTS,
    )
    assert set(read_landed_files(job)) == set(EXPECTED_LANDED_FILES) - {
        "a_20240101.txt"
    }


def test_target_outage_fails_run_and_retry_loads_all_files(job, tmp_path):
    original_target, job.target_folder = job.target_folder, f"{tmp_path}/not a folder"
    Path(job.target_folder).touch()
    with pytest.raises(Exception, match="not a folder"):
        job.run(RUN_TS)
    job.target_folder = original_target
    job.run(RUN_TS)
    assert_each_file_loaded_once(job)


def test_job_ids_are_contiguous_and_staging_is_cleaned_up(job):
    for run_ts in (RUN_TS, NEXT_RUN_TS):
        job.run(run_ts)
        assert list(Path(job.work_folder, "staging").iterdir()) == []
    assert_rows(
        job.ledger.read().select("job_id").distinct(),
        zip(range(1, len(EXPECTED_LANDED_FILES) + 4)),
    )


def test_loaded_file_is_skipped_when_its_stem_is_selected_again(spark, job):
    def make_feed(*names: str) -> TableFeed:
        defaults = {
            "source_year": 2024,
            "source_month": 3,
            "published_at": RUN_TS,
            "content": b"x",
        }
        return TableFeed(
            table(
                spark,
                "source_files",
                [{"file_name": name, **defaults} for name in names],
            )
        )

    job.feed = make_feed("s.20240102.txt")
    job.run(RUN_TS)
    job.feed = make_feed("s.20240102.txt", "s.20240320.txt")
    report = job.run(datetime(2024, 3, 21))
    assert_rows(
        report.outcomes.select("file_name", "outcome"), [("s.20240320.txt", "landed")]
    )
    assert_rows(report.discarded.select("file_name"), [("s.20240102.txt",)])


def test_rejects_concurrent_run(spark, job):
    with exclusive_run(spark, get_lock_folder(job.work_folder)), pytest.raises(
        RunInProgress
    ):
        job.run(RUN_TS)
    assert not Path(job.target_folder).exists()
    assert "Another run is active" in job.outbox.read().first().message


def test_ingests_folder_feed_and_notifies_when_no_new_files(spark, tmp_path, job):
    for path in [
        "2024/02/a_20240201.txt",
        "2024/02/sub/b_20240201.txt",
        "2023/12/c_20240201.txt",
    ]:
        (tmp_path / "source" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source" / path).write_bytes(b"")
    job.feed = folder_feed(spark, f"{tmp_path}/source")
    assert job.run(RUN_TS).summary.first().notice is None
    assert job.run(NEXT_RUN_TS).summary.first().notice == "No new file to process."
    assert read_landed_files(job) == {"a_20240201.txt": b""}
    assert_rows(
        job.outbox.read().filter("kind = 'empty'").select("created_at"),
        [(NEXT_RUN_TS,)],
    )


def test_staging_lists_only_lookback_months_and_retries_only_failed_downloads(
    spark, tmp_path
):
    call_log_path = tmp_path / "calls"

    def list_month(year, month):
        return [f"{year}-{month}.txt", "in every month/"]

    def download(year, month, name):
        with call_log_path.open("a") as log:
            log.write(f"{name}\n")
        if name == "2024-2.txt" and call_log_path.read_text().count(name) == 1:
            raise TimeoutError("no answer")
        return name.encode()

    feed = RemoteFeed(list_month, download, connections=2)
    lookback = Lookback(date(2024, 3, 1), days=10)
    names = ["2024-2.txt", "2024-3.txt", "in every month/"]
    for expected_error in ["TimeoutError: no answer", None]:
        staged_df = stage_files(spark, feed, lookback, f"{tmp_path}/staging")
        assert_rows(
            staged_df.select("file_name", "error"),
            zip(names, [expected_error, None, None]),
        )
    assert sorted(call_log_path.read_text().splitlines()) == ["2024-2.txt", *names]


def test_ingest_supports_database_ledger(spark, tmp_path, job):
    # Derby runs embedded in the test JVM. It stores Spark strings as CLOBs, which it cannot compare.
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = "jdbc:derby:memory:ledger;create=true"
    create_empty_df(spark, table_schema("ingest_ledger")).write.jdbc(url, "ledger")
    job.ledger = DatabaseLedger(
        spark, url, "ledger", {"pushDownPredicate": "false"}, connections=2
    )
    job.ledger.append(table(spark, "ingest_ledger", [PREVIOUS_LOAD_EVENT]), "earlier")

    lookback = Lookback(RUN_TS.date())
    assert preview_ingest(spark, job.feed, job.ledger, lookback).first().landed == len(
        EXPECTED_LANDED_FILES
    )
    for _ in range(2):
        job.run(RUN_TS)
    assert_each_file_loaded_once(job)
    assert preview_ingest(spark, job.feed, job.ledger, lookback).first().landed == 0


def test_each_attempted_file_is_logged_with_new_job_id(result_of, data_dir):
    events_df = result_of(ingest.ingest_ledger_events)
    assert_matches_sql(
        events_df.drop("job_id"), data_dir, ingest_sql.LEDGER_EVENTS_WITHOUT_IDS
    )
    jobs = events_df.select("file_name", "job_id").distinct().collect()
    new_ids = {job.job_id for job in jobs}
    assert len(jobs) == len(new_ids) == len({job.file_name for job in jobs})
    assert new_ids.isdisjoint(
        [None, *(row["job_id"] for row in read_rows(data_dir, "ingest_ledger"))]
    )


def test_recovery_closes_open_jobs_and_is_idempotent(spark, tmp_path, awkward_dir):
    existing_df = scan_table(spark, awkward_dir, "ingest_ledger")
    ledger = StoredLedger(spark, f"{tmp_path}/ledger", existing_df)
    recovered_jobs = recover_ledger(spark, ledger, str(tmp_path), RUN_TS).collect()
    steps = list(enumerate(FAILURE_EVENTS, 1))
    expected_events = [
        (job.job_id, job.last_seq + offset, *event)
        for job in recovered_jobs
        for offset, event in steps
    ]
    assert (
        recovered_jobs
        and recover_ledger(spark, ledger, str(tmp_path), NEXT_RUN_TS).isEmpty()
    )
    assert_rows(
        ledger.read().exceptAll(existing_df).select("job_id", "seq", "entity", "event"),
        expected_events,
    )
    assert existing_df.exceptAll(ledger.read()).isEmpty()
