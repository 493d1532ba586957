"""Tests that streaming jobs produce the same rows regardless of batch boundaries, replays or restarts."""

from __future__ import annotations

import pytest

from shapegrid.index.building import create_empty_index
from shapegrid.index.stored import GridIndex
from shapegrid.model import GridSpec
from shapegrid.operators.fitting import fit
from shapegrid.operators.health import audit_postings
from shapegrid.operators.search import search
from shapegrid.operators.sketching import place
from shapegrid.plans import streams, streams_sql
from shapegrid.plans.tables import TableCatalog
from shapegrid.sources.store import MAX_FOLDERS, Store
from shapegrid.streaming.adaptive import AdaptiveIndex
from shapegrid.streaming.answers import QueryResponder, StandingTopK
from shapegrid.streaming.ingest import TextIngest
from shapegrid.streaming.runner import IdempotentBatchWriter, start, read_text_stream
from shapegrid.streaming.sensors import DailySeries, SensorAlerts
from shapegrid.streaming.watches import ExpiringWatches
from tests.frames import rows, make_series_df, walks
from tests.sql_check import assert_same_rows, run_sql


@pytest.fixture
def tables(spark, odd_dir, tmp_path):
    return TableCatalog(spark, odd_dir, str(tmp_path))


def make_overlapping_batches(df, key_col: str) -> list:
    """Return three batches, where the second overlaps the first and the third replays the first in full."""
    first_batch_df = df.where(f"pmod(hash({key_col}), 10) < 9")
    return [first_batch_df, df.where(f"pmod(hash({key_col}), 10) > 4"), first_batch_df]


def assert_matches_sql(df, sql: str, tables: TableCatalog) -> None:
    expected = run_sql(sql, tables.data_dir)
    common_columns = [name for name in expected.column_names if name in df.columns]
    assert_same_rows(
        df.select(*common_columns).toArrow(), expected.select(common_columns)
    )


def test_files_are_ingested_once_despite_checkpoint_loss(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The header and the short line are deliberate.
    for name, text in {
        "a.csv": "id,v1,v2\n1,2,3\n1,2,3\n\n",
        "b.txt": "2,1\n3,NaN,4",
    }.items():
        (input_dir / name).write_text(text)
        ingest = TextIngest(spark, f"{tmp_path}/loaded", length=2)
        start(
            read_text_stream(spark, str(input_dir)),
            ingest,
            f"{tmp_path}/progress-{name}",
        ).awaitTermination()
    assert rows(ingest.ledger()) == [("a.csv", 4, 2, 0, 2), ("b.txt", 2, 0, 1, 1)]
    assert rows(ingest.store.read("series").select("series_id")) == [(1,), (1,), (3,)]
    assert rows(ingest.store.read("quarantine")) == [
        ("a.csv", "", "malformed"),
        ("a.csv", "id,v1,v2", "malformed"),
        ("b.txt", "2,1", "wrong_length"),
    ]


def test_replayed_queries_are_answered_once(tables):
    index = tables.index()
    for batch_df in make_overlapping_batches(tables.read("query_series"), "query_id"):
        job = QueryResponder(index, tables.out("answers"), 0.2)
        job(batch_df)
    assert_matches_sql(job.answers(), streams_sql.STREAM_QUERY_ANSWERS, tables)
    assert {row.reason for row in job.quarantine().collect()} == {
        "missing",
        "wrong_length",
        "null_point",
    }


def test_standing_top_k_commits_after_each_batch(tables):
    for version, batch_df in enumerate(
        make_overlapping_batches(tables.read("time_series"), "series_id"), start=1
    ):
        job = StandingTopK(
            tables.queries(), tables.out("lists"), tables.criteria(), carry=["batch_no"]
        )
        job(batch_df)
        assert job.store.version == version
    assert_matches_sql(job.lists(), streams_sql.STREAM_STANDING_TOPK, tables)


@pytest.mark.parametrize("watches_first", [True, False])
def test_watch_alerts_are_independent_of_arrival_order(tables, watches_first):
    series_df = tables.read("time_series")
    queries_df = tables.read("query_series")
    batches = [(series_df, queries_df.limit(0)), (series_df.limit(0), queries_df)]
    for batch in [
        *(reversed(batches) if watches_first else batches),
        (series_df, queries_df),
    ]:
        job = ExpiringWatches(
            tables.spark,
            tables.out("watches"),
            tables.criteria(radius=4, skip_flat=True),
            days=7,
        )
        job(job.arrivals(*batch))
    assert_matches_sql(job.alerts(), streams_sql.STREAM_EXPIRING_WATCHES, tables)


def test_partial_day_alerts_are_replaced_when_new_readings_arrive(tables):
    snapshots = []
    for batch_df in make_overlapping_batches(
        tables.read("sensor_readings"), "reading_id"
    ):
        job = SensorAlerts(
            tables.queries(),
            tables.out("days"),
            tables.criteria(radius=4, skip_flat=True),
        )
        job(batch_df)
        snapshots.append(rows(job.alerts()))
    assert snapshots[0] and snapshots[0] != snapshots[1] == snapshots[2]
    assert_matches_sql(job.alerts(), streams_sql.STREAM_SENSOR_ALERTS, tables)
    assert_matches_sql(job.days(), streams_sql.STREAM_DAILY_SERIES, tables)
    assert (
        job.store.read("late_readings").count()
        == job.days().groupBy().sum("late").first()[0]
        > 0
    )


def test_single_sensor_batch_rewrites_one_shard_and_bounds_folder_count(
    spark, tmp_path, monkeypatch
):
    def make_readings_df(first_id: int, num_sensors: int):
        timestamp_exprs = [
            f"TIMESTAMP_NTZ '2025-04-21 10:00' AS {name}"
            for name in ("measured_at", "received_at")
        ]
        id_exprs = [f"id + {first_id} AS reading_id", "id AS sensor_id"]
        return spark.range(num_sensors).selectExpr(
            *id_exprs, *timestamp_exprs, "1F AS reading"
        )

    monkeypatch.setattr("shapegrid.streaming.sensors._MAX_SHARD_FOLDERS", 2)
    job = DailySeries(spark, str(tmp_path), buckets=4)
    job(make_readings_df(0, num_sensors=40))
    initial_folders = set(job.store.tables["days"].folders)
    for first_id in (100, 200, 300):
        job(make_readings_df(first_id, num_sensors=1))
    assert (
        len(initial_folders) == 4
        and len(initial_folders & set(job.store.tables["days"].folders)) == 3
    )
    assert (
        len(job.store.tables["readings"].folders) == 5
        and job.store.read("readings").count() == 43
    )
    assert rows(job.days().where("timely > 1").select("sensor_id", "timely")) == [
        (0, 4)
    ]


def test_repeated_appends_keep_folder_count_bounded(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch_id in range(100):
        store.commit(
            append={
                "rows": store.stage(spark.range(batch_id, batch_id + 1, 1, 1), "rows")
            }
        )
        assert len(store.tables["rows"].folders) <= MAX_FOLDERS
    assert sorted(row.id for row in store.read("rows").collect()) == list(range(100))


def test_idempotent_writer_skips_replayed_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1):
        job = IdempotentBatchWriter(
            Store(spark, str(tmp_path)), "rows", lambda batch_df: batch_df
        )
        job(spark.range(5), batch_id)
    assert job.store.read("rows").count() == 10


def test_adaptive_index_refits_only_on_drift(spark, tmp_path):
    base_df = make_series_df(spark, walks(400))
    drifted_df = make_series_df(
        spark, walks(400, seed=1) + 5 * walks(1, seed=2), first_id=400
    )
    model = fit(base_df, GridSpec(96, sample_fraction=1.0))
    job = AdaptiveIndex(create_empty_index(base_df, str(tmp_path), model))
    job(base_df)
    assert job.state["refits"] == 0 and job.index.model == model

    for _ in range(2):
        job = AdaptiveIndex(GridIndex.open(spark, str(tmp_path)))
        job(drifted_df)
    assert (job.state["refits"], job.size(), job.drift()) == (1, 800, 0)
    assert audit_postings(
        job.index.postings(),
        place(base_df.union(drifted_df), job.index.model),
        model.spec,
    ).isEmpty()


def test_final_search_of_adaptive_index_covers_all_series(spark, data_dir, tmp_path):
    result_df = streams.stream_adaptive_refit(spark, data_dir, str(tmp_path))
    searches_df = result_df.where("NOT during_refit")
    during_refit_df = result_df.where("during_refit AND refits = 0")
    tables = TableCatalog(spark, data_dir)
    index = GridIndex.open(spark, f"{tmp_path}/index")
    states = sorted(
        searches_df.select("search_no", "indexed_series", "refits").distinct().collect()
    )
    assert (
        len(states) == 3
        and states[-1].refits >= 1
        and states[-1].indexed_series == index.size()
    )
    assert audit_postings(
        index.postings(), place(tables.series(), index.model), index.model.spec
    ).isEmpty()
    columns = ["query_id", "rank", "series_id", "votes", "distance"]
    assert rows(searches_df.where("search_no = 3").select(*columns)) == rows(
        index.search(tables.queries(), 0.2).select(*columns)
    )
    ingested_df = tables.series().where(
        f"batch_no <= {3 * during_refit_df.first().search_no}"
    )
    initial_model_result_df = search(ingested_df, tables.queries(), tables.criteria())
    assert rows(during_refit_df.select(*columns)) == rows(
        initial_model_result_df.select(*columns)
    )
