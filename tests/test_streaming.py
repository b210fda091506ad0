"""Tests that streams match batch results for any micro-batch split and count each row exactly once across restarts."""

import pytest

from policyframe.catalog import JOBS, get_reference_sql
from policyframe.sources.schemas import CLAIMS_SCHEMA
from policyframe.sources.tables import prepare_claims
from policyframe.streaming import changes, claims, jobs, runner
from tests.building import (
    add_file,
    make_edge_case_tables,
    make_change,
    make_claim,
    day,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_rows

STREAMED_TABLES = ("claims", "claim_changes")


def remove_last_batch_commit(output_dir):
    """Simulate a stop after the sink has written a batch but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "checkpoint" / "commits"
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def read_claims_stream(spark, data_dir):
    return prepare_claims(
        runner.read_stream(
            spark, f"{data_dir}/claims.parquet", CLAIMS_SCHEMA, batch_bytes=1
        )
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]
)
def test_stream_resumes_from_checkpoint(spark, tmp_path, monkeypatch, name):
    for module in (runner, changes):
        monkeypatch.setattr(module, "COMPACT_EVERY_BATCHES", 2)
        monkeypatch.setattr(module, "COMPACT_AT_SHARE", 0)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    tables = make_edge_case_tables()
    write_tables(
        data_dir,
        {table: rows for table, rows in tables.items() if table not in STREAMED_TABLES},
    )

    for run_index in range(3):
        for table in STREAMED_TABLES:
            add_file(data_dir, table, tables[table][run_index::3])
        if run_index == 1:
            remove_last_batch_commit(output_dir)
        result = JOBS[name](spark, str(data_dir), str(output_dir))
    assert_matches_sql(result, str(data_dir), get_reference_sql(JOBS[name]))


def test_replayed_change_batch_writes_no_new_files(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_tables(
        data_dir, {"claim_changes": [make_change(1), make_change(2, policy_id=None)]}
    )
    jobs.stream_changes_upsert(spark, str(data_dir), str(output_dir))
    files_before_replay = set(output_dir.rglob("*.parquet"))
    remove_last_batch_commit(output_dir)
    assert (
        jobs.stream_changes_upsert(spark, str(data_dir), str(output_dir)).count() == 1
    )
    assert set(output_dir.rglob("*.parquet")) == files_before_replay


def test_streaming_upsert_continues_from_batch_merge(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_tables(
        data_dir,
        {"claims": [make_claim()], "claim_changes": [make_change(1, claim_amount=200)]},
    )
    JOBS["claim_changes_merge"](spark, str(data_dir), output_dir)
    add_file(data_dir, "claim_changes", [make_change(2, claim_amount=300)])
    assert collect_rows(
        jobs.stream_changes_upsert(spark, str(data_dir), output_dir).select(
            "claim_amount"
        )
    ) == [(300,)]


def test_running_stream_updates_daily_volume_for_late_claim(spark, tmp_path):
    add_file(tmp_path, "claims", [make_claim(), make_claim(reported_at=day(400))])
    job = claims.daily_volume(
        read_claims_stream(spark, tmp_path), str(tmp_path / "output")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(tmp_path, "claims", [make_claim(claim_amount=5000)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(job.read())) == [
        (day(0).date(), "Auto", 2, 1, 5100),
        (day(400).date(), "Auto", 1, 0, 100),
    ]


def test_invalid_claims_are_quarantined_with_failed_rules(spark, tmp_path):
    write_tables(
        tmp_path,
        {"claims": [make_claim(premium=0), make_claim(claim_amount=-1), make_claim()]},
        files=3,
    )
    claims.quality_monitor(
        read_claims_stream(spark, tmp_path), str(tmp_path / "output")
    ).catch_up()
    quarantine = spark.read.parquet(str(tmp_path / "output" / "quarantine"))
    assert sorted(row.failed_rules for row in quarantine.collect()) == [
        ["negative_claim", "recovery_exceeds_claim"],
        ["non_positive_premium"],
    ]


def test_large_state_uses_rocksdb_without_changing_session_config(spark, tmp_path):
    add_file(tmp_path, "claims", [make_claim()])
    query = claims.track_duplicate_policies(
        read_claims_stream(spark, tmp_path), str(tmp_path / "output")
    ).start()
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert all(spark.conf.get(key, None) is None for key in runner.LARGE_STATE_SETTINGS)


def test_small_state_uses_fewer_partitions_without_changing_session_config(
    many_tasks, tmp_path
):
    add_file(tmp_path, "claims", [make_claim()])
    query = claims.type_totals(
        read_claims_stream(many_tasks, tmp_path), str(tmp_path / "output")
    ).start()
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == runner.SMALL_STATE_PARTITIONS
    )
    assert many_tasks.conf.get("spark.sql.shuffle.partitions") == "32"
