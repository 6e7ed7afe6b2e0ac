import random
from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from purchase_cadence import purchase_gaps, summarize_intervals
from purchase_cadence.cli import main
from purchase_cadence.plans.backfill import split_into_time_batches
from purchase_cadence.plans.interval_table import IntervalTable
from purchase_cadence.plans.ledger import PurchaseLedger
from purchase_cadence.plans.summary_table import SummaryTable, adjust_gap_counts
from purchase_cadence.queries.upkeep import AMENDMENTS_MERGE_SQL
from purchase_cadence.sources import store as store_module
from purchase_cadence.sources.filesystem import Folder
from purchase_cadence.sources.outputs import Outputs, publish
from purchase_cadence.sources.store import (
    CHANGE_COL,
    SIGN_COL,
    Store,
    partition_by_hash,
)
from purchase_cadence.sources.tables import read_table
from purchase_cadence.streaming.histories import CycleReportStream, LapseAlerts
from purchase_cadence.streaming.ingest import PurchaseDeduplicator
from purchase_cadence.streaming.intervals import IntervalStream
from tests.building import (
    AMENDMENT_SCHEMA,
    PURCHASE_SCHEMA,
    day,
    history_rows,
    purchases_table,
    table,
)
from tests.comparing import assert_same_rows, connect_duckdb, rows_of, sql_rows


def test_interrupted_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.batch() as batch:
        batch.replace("numbers", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.batch(1) as batch:
        batch.replace("numbers", spark.range(50))
        raise KeyboardInterrupt
    assert (store.batch_ids(), store.read("numbers").count()) == ([0], 2)

    snapshot = store.snapshot()
    with store.batch(1) as batch:
        batch.append("numbers", spark.range(3))
    assert (
        snapshot.read("numbers").count(),
        Store(spark, str(tmp_path)).read("numbers").count(),
    ) == (2, 5)
    with pytest.raises(ValueError, match="cannot follow"), store.batch(1):
        pass
    with pytest.raises(FileNotFoundError, match="letters"):
        store.read("letters")


@pytest.mark.parametrize(
    "layout", [{}, {"latest": partition_by_hash("key")}], ids=["whole", "in parts"]
)
def test_upserts_and_deletes_survive_compaction(spark, tmp_path, monkeypatch, layout):
    monkeypatch.setattr(store_module, "MAX_DELTAS", 3)
    store, expected, rng = Store(spark, str(tmp_path), layout), {}, random.Random(0)
    for version in range(6):
        keys = rng.sample([None, *"abcde"], 4)
        changes = [
            (key, version, rng.choice(["update", "update", "delete"])) for key in keys
        ]
        with store.batch() as batch:
            batch.upsert(
                "latest",
                table(
                    spark, f"key string, version bigint, {CHANGE_COL} string", changes
                ),
                ["key"],
            )
        expected |= {
            key: version if change == "update" else None for key, _, change in changes
        }
        stored = sorted(map(tuple, store.read("latest", ["key"]).collect()), key=str)
        assert stored == sorted(
            (entry for entry in expected.items() if entry[1] is not None), key=str
        )
    assert list(tmp_path.glob("*/latest.merged"))
    assert max(map(len, store.latest().folders["latest"].values())) <= 3


def test_appended_tables_are_compacted_and_read_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_DELTAS", 3)
    for batch_id in (0, 1, 2, 5, 6, 9):
        with Store(spark, str(tmp_path)).batch(batch_id) as batch:
            batch.append("numbers", spark.range(batch_id, batch_id + 1))
    assert (
        Store(spark, str(tmp_path)).superseded_paths()
        == sorted(map(str, tmp_path.glob("batch-*")))[:3]
    )
    monkeypatch.delattr(Folder, "names")
    store = Store(spark, str(tmp_path))
    assert (
        sorted(number for (number,) in store.read("numbers").collect())
        == store.batch_ids()
        == [0, 1, 2, 5, 6, 9]
    )
    assert [store.has_batch(batch_id) for batch_id in (2, 3, 9, 10)] == [
        True,
        False,
        True,
        False,
    ]


def test_output_paths_are_stable_across_reruns_and_interruptions(spark, tmp_path):
    for size in (5, 2):
        publish(spark, str(tmp_path), numbers=spark.range(size))
    with pytest.raises(KeyboardInterrupt), Outputs(
        spark, str(tmp_path)
    ).replace() as staging:
        spark.range(50).write.parquet(staging.path("numbers"))
        raise KeyboardInterrupt
    assert pq.read_table(tmp_path / "numbers")["id"].to_pylist() == [0, 1]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2
    assert [
        pq.read_table(backup).num_rows
        for backup in tmp_path.glob("_versions/*/replaced/numbers")
    ] == [5]


@pytest.mark.parametrize("renames_done", range(7))
def test_swap_interrupted_between_renames_is_rolled_forward(
    spark, tmp_path, monkeypatch, renames_done
):
    outputs = Outputs(spark, str(tmp_path))
    call_counter = count()
    original_rename = Folder.rename

    def publish_version(version, names):
        with outputs.replace() as staging:
            for name in names:
                staging.folder.create(f"{name}/version", version.encode())

    def read_published_versions():
        return {
            file.parent.name: file.read_text() for file in tmp_path.glob("*/version")
        }

    def failing_rename(folder, *paths):
        if next(call_counter) == renames_done:
            raise KeyboardInterrupt
        original_rename(folder, *paths)

    publish_version("old", "ab")
    monkeypatch.setattr(Folder, "rename", failing_rename)
    with pytest.raises(KeyboardInterrupt):
        publish_version("new", "abc")
    committed = (
        dict.fromkeys("abc", "new") if renames_done else dict.fromkeys("ab", "old")
    )
    assert len(set(read_published_versions().values())) <= 1
    assert {
        name: Folder(spark, outputs.current_path(name)).read("version").decode()
        for name in committed
    } == committed

    if renames_done % 2:
        assert main(["recover", str(tmp_path)]) == 0
    else:
        publish_version("next", "")
    assert read_published_versions() == committed
    assert outputs.finish_swap() == []
    assert len(list(tmp_path.glob("_versions/*/replaced/*"))) == 2 * bool(renames_done)


def test_committed_output_is_readable_before_swap_completes(
    spark, tmp_path, monkeypatch
):
    publish(spark, str(tmp_path), numbers=spark.range(5))
    monkeypatch.setattr(Outputs, "finish_swap", lambda _: [])
    assert (
        publish(spark, str(tmp_path), numbers=spark.range(2)).read("numbers").count()
        == 2
    )


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="in the way"):
        publish(spark, str(tmp_path), numbers=spark.range(2))
    assert [file.name for file in (tmp_path / "numbers").iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    "kind",
    [
        IntervalTable,
        PurchaseLedger,
        SummaryTable,
        IntervalStream,
        CycleReportStream,
        LapseAlerts,
        PurchaseDeduplicator,
    ],
)
def test_single_row_batch_reads_one_partition_per_large_table(
    spark, tmp_path, monkeypatch, kind
):
    rows = history_rows(
        {(f"buyer {number}", "A"): range(number % 7, 150, 7) for number in range(40)}
    )
    line = rows[0] | {"line_id": -1, "order_date": day(149.5), "received_at": day(150)}
    amendment = table(
        spark,
        AMENDMENT_SCHEMA,
        [line | {"amendment_id": 0, "amended_at": day(150), "is_void": False}],
    )
    history = table(spark, PURCHASE_SCHEMA, rows)
    incoming = table(spark, PURCHASE_SCHEMA, [line])
    job = kind(spark, str(tmp_path))
    run_initial_load, run_incremental_load = {
        IntervalTable: (lambda: job.load(0, history), lambda: job.load(1, incoming)),
        PurchaseLedger: (lambda: job.load(history), lambda: job.merge(1, amendment)),
        SummaryTable: (lambda: job.build(history), lambda: job.refresh(1, amendment)),
    }.get(kind, (lambda: job.commit(history, 0), lambda: job.commit(incoming, 1)))
    run_initial_load()

    scanned, load = set(), Store.load
    monkeypatch.setattr(
        Store,
        "load",
        lambda store, schema, paths: scanned.update(paths)
        or load(store, schema, paths),
    )
    run_incremental_load()
    tables = [
        path.split("/")[1]
        for path in scanned
        if path.startswith("batch-0000000000") and "=" in path
    ]
    assert len(tables) == len(set(tables)) > 0
    assert all(len(job.store.latest().folders[name]) >= 8 for name in tables)


@pytest.mark.parametrize("kind", [IntervalTable, CycleReportStream, LapseAlerts])
def test_rows_read_by_all_buyer_batch_do_not_grow_with_history_length(
    spark, tmp_path, monkeypatch, kind
):
    buyers = [(f"buyer {number}", "A") for number in range(40)]
    # One late-arriving row splits the last purchase interval in its history.
    incoming = history_rows(dict.fromkeys(buyers, [1010]) | {buyers[0]: [995, 1010]})
    incoming = table(
        spark,
        PURCHASE_SCHEMA,
        [row | {"line_id": -1 - row["line_id"]} for row in incoming],
    )
    scanned, load = set(), Store.load
    monkeypatch.setattr(
        Store,
        "load",
        lambda store, schema, paths: scanned.update(paths)
        or load(store, schema, paths),
    )

    def count_rows_read(first_day):
        job_dir = tmp_path / str(first_day)
        job = kind(spark, str(job_dir))
        load_batch = (
            job.load
            if kind is IntervalTable
            else lambda batch_id, df: job.commit(df, batch_id)
        )
        load_batch(
            0,
            purchases_table(spark, dict.fromkeys(buyers, range(first_day, 1001, 100))),
        )
        scanned.clear()
        load_batch(1, incoming)
        row_counts = Counter()
        for path in (
            path
            for path in scanned
            if path.startswith("batch-0000000000") and "=" in path
        ):
            row_counts[path.split("/")[1]] += pq.read_table(job_dir / path).num_rows
        return row_counts

    short_history_counts = count_rows_read(800)
    long_history_counts = count_rows_read(0)
    assert short_history_counts == long_history_counts
    assert long_history_counts.pop("histories") == len(buyers)
    assert 0 < sum(long_history_counts.values()) < len(buyers) / 4


def test_backfill_batches_contain_each_row_once_in_time_order(spark):
    purchases = purchases_table(spark, {("ann", "A"): [0, 1, 3, 8, 9, None]})
    batches = split_into_time_batches(purchases, "order_date", 3)
    assert [[row.line_id for row in batch.collect()] for batch in batches] == [
        [0, 1],
        [2],
        [3, 4, 5],
    ]
    assert [
        batch.count()
        for batch in split_into_time_batches(purchases.limit(0), "order_date", 2)
    ] == [0, 0]


def test_late_purchase_rewrites_only_subsequent_rows(spark, tmp_path):
    *initial_rows, late_row = history_rows(
        {("bo", "A"): [0, 5], ("ann", "A"): [0, 10, 20, 30, 25]}
    )
    interval_table = IntervalTable(spark, str(tmp_path))
    interval_table.load(0, table(spark, PURCHASE_SCHEMA, initial_rows))
    interval_table.load(1, table(spark, PURCHASE_SCHEMA, [late_row]))
    written = spark.read.parquet(
        *map(str, tmp_path.glob("batch-0000000001-*/intervals"))
    )
    changes = written.select("purchase_seq", "interval_days", CHANGE_COL).collect()
    assert sorted(changes) == [(4, 5, "insert"), (5, 5, "update")]


def test_ledger_merge_is_idempotent_and_order_independent(spark, messy_dir, tmp_path):
    amendments = rows_of(read_table(spark, messy_dir, "purchase_amendments"))
    for batch_id, offset in enumerate([2, 0, 2, 1], start=1):
        ledger = PurchaseLedger(spark, str(tmp_path))
        ledger.load(read_table(spark, messy_dir, "purchases"))
        ledger.merge(batch_id, table(spark, AMENDMENT_SCHEMA, amendments[offset::3]))
    assert_same_rows(
        ledger.read(), sql_rows(connect_duckdb(messy_dir), AMENDMENTS_MERGE_SQL)
    )


def test_refresh_inserts_updates_and_deletes_categories_idempotently(spark, tmp_path):
    histories = {
        ("ann", "fading"): [0, 5, 9],
        ("ann", "growing"): [0, 4],
        ("bo", "steady"): [0, 2, 4, 10],
    }
    purchases = purchases_table(spark, histories)
    updated = {
        "line_id": 2,
        "is_void": False,
        "user_id": "ann",
        "category": "growing",
        "order_date": day(12),
    }
    voided = {"line_id": 6, "is_void": True}
    amendments = [
        row | {"amendment_id": n, "amended_at": day(20)}
        for n, row in enumerate([updated, voided])
    ]
    for _ in range(2):
        summary = SummaryTable(spark, str(tmp_path))
        summary.build(purchases)
        summary.refresh(1, table(spark, AMENDMENT_SCHEMA, amendments))
        assert sorted(summary.read().select("category", "n", "mean").collect()) == [
            ("growing", 2, 6),
            ("steady", 2, 5),
        ]


def test_refresh_matches_rebuild_after_duplicate_and_stale_amendments(
    spark, messy_dir, tmp_path
):
    purchases, amendments = (
        read_table(spark, messy_dir, name)
        for name in ("purchases", "purchase_amendments")
    )
    older, newer = split_into_time_batches(amendments, "amended_at", 2)
    summary = SummaryTable(spark, str(tmp_path / "summary"))
    ledger = PurchaseLedger(spark, str(tmp_path / "ledger"))
    summary.build(purchases)
    ledger.load(purchases)
    for batch_id, batch_df in enumerate([newer, newer, older], start=1):
        summary.refresh(batch_id, batch_df)
        ledger.merge(batch_id, batch_df)
        assert_same_rows(
            summary.read(),
            summarize_intervals(purchase_gaps(ledger.read(), read_once=True)),
        )
        assert summary.store.read("gap_counts").where("count <= 0").isEmpty()


def test_retracting_uncounted_gap_fails_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(
        PySparkException, match="than were counted in A"
    ), store.batch() as batch:
        adjust_gap_counts(
            batch,
            table(
                spark,
                f"category string, interval_days long, {SIGN_COL} int",
                [("A", 3, -1)],
            ),
        )
    assert store.batch_ids() == []
