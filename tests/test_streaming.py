"""Streaming jobs and keyed merges: restarts, replays and out-of-order arrivals give the batch answers."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from comptoir.operators.buckets import BucketedTable
from comptoir.plans.addresses import merge_address_changes
from comptoir.session import work_path
from comptoir.sources.schemas import ADDRESS_CHANGES, ADDRESSES, INVOICE_LINES, ORDER_LINES, ORDERS
from comptoir.sources.sinks import csv_sink
from comptoir.streaming import jobs as stream_jobs
from comptoir.streaming.sinks import BucketMerge, DeliverOnce, UpdateLog

T0 = dt.datetime(2022, 3, 1, 12, 0, 0)


def land(df, landing, wave):
    df.write.parquet(f"{landing}/wave={wave:05d}")


def test_update_log_replay_is_idempotent(spark):
    run = work_path(spark, "update_log")
    log = UpdateLog(run, ["k"])
    log(spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long"), 0)
    batch = spark.createDataFrame([("a", 5)], "k string, n long")
    log(batch, 1)
    log(batch, 1)
    assert sorted(map(tuple, log.current(spark).collect())) == [("a", 5), ("b", 2)]


def test_order_line_dedup_across_waves(spark):
    rows = [(1, "10", "p", None, "1.00", "1", "1.00"), (2, "11", "p", None, "2.00", "1", "2.00")]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    run = work_path(spark, "line_dedup")
    land(lines, f"{run}/in", 0)
    stream_jobs.order_line_stream_dedup(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    land(lines.unionAll(lines.filter("orderlineid = 1")), f"{run}/in", 1)
    out = stream_jobs.order_line_stream_dedup(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    assert sorted(r.orderlineid for r in out.collect()) == [1, 2]


def test_keys_are_delivered_once_without_streaming_state(spark):
    run = work_path(spark, "deliver_once")
    deliver = DeliverOnce(f"{run}/out", "id")
    batch = lambda *ids: spark.createDataFrame([(i, "x") for i in ids], "id long, note string")
    delivered = lambda n, *ids: sorted((r.id for r in deliver(batch(*ids), n).collect()), key=str)
    assert delivered(0, 1, 1, 5, None) == [1, 5, None]
    assert delivered(1, 5, 3, None) == [3]
    assert delivered(2, 1, 3, 9) == [9]
    assert delivered(3) == []
    # A replayed batch delivers the same rows again, in place of the first ones.
    assert delivered(1, 5, 3, None) == [3]
    assert sorted(r.id or 0 for r in spark.read.parquet(f"{run}/out").collect()) == [0, 1, 3, 5, 9]


def test_order_line_stream_keeps_no_state(spark):
    run = work_path(spark, "line_state")
    lines = spark.createDataFrame([(1, "10", "p", None, "1.00", "1", "1.00")], ORDER_LINES)
    land(lines, f"{run}/in", 0)
    stream_jobs.order_line_stream_dedup(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    assert not os.path.exists(f"{run.removeprefix('file:')}/ckpt/state")


def test_address_change_stream_resolves_out_of_order_changes(spark):
    dump = spark.createDataFrame(
        [("A", "1", "Rue", "01000", "X", "OSM", "1", "1"), ("B", "2", "Rue", "02000", "Y", "OD", "2", "2")] * 2,
        ADDRESSES,
    )
    t = T0
    changes = [
        (1, "A", "U", t + dt.timedelta(days=2), "9", "Late", "01000", "X", "OSM", "1", "1"),
        (2, "A", "U", t + dt.timedelta(days=1), "8", "Early", "01000", "X", "OSM", "1", "1"),
        (3, "B", "D", t + dt.timedelta(days=1), None, None, None, None, None, None, None),
        (4, "B", "U", t, "7", "Before delete", "02000", "Y", "OD", "2", "2"),
        (5, "C", "I", t, "5", "New", "03000", "Z", "CAD", "3", "3"),
        (6, "C", "U", t, "6", "Same instant, higher id", "03000", "Z", "CAD", "3", "3"),
    ]
    feed = spark.createDataFrame(changes, ADDRESS_CHANGES)
    run = work_path(spark, "address_stream")
    # The newest change of A and the delete of B arrive first; older changes come later, one repeated.
    land(feed.filter(F.col("change_id").isin(1, 3, 6)), f"{run}/in", 0)
    stream_jobs.address_change_stream_merge(spark, dump, f"{run}/in", f"{run}/table", f"{run}/ckpt")
    land(feed.filter(F.col("change_id").isin(2, 4, 5, 6)), f"{run}/in", 1)
    got = stream_jobs.address_change_stream_merge(spark, dump, f"{run}/in", f"{run}/table", f"{run}/ckpt")
    want = merge_address_changes(dump, feed)
    assert Counter(got.collect()) == Counter(want.collect())
    assert {r.id_bano: r.nom_voie for r in got.collect()} == {"A": "Late", "C": "Same instant, higher id"}


def test_changes_in_many_files_rewrite_the_table_once(spark):
    dump = spark.createDataFrame([(str(i), "1", "Rue", "01000", "X", "OSM", "1", "1") for i in range(40)], ADDRESSES)
    feed = [(i, str(i), "U", T0, "9", "New", "01000", "X", "OSM", "1", "1") for i in range(40)]
    run = work_path(spark, "address_files")
    spark.createDataFrame(feed, ADDRESS_CHANGES).repartition(4).write.parquet(f"{run}/in")
    got = stream_jobs.address_change_stream_merge(spark, dump, f"{run}/in", f"{run}/table", f"{run}/ckpt")
    assert [r.nom_voie for r in got.collect()] == ["New"] * 40
    assert sorted(spark.read.parquet(f"{run}/table/_commits").select("merge").toPandas()["merge"]) == [0, 1]


def test_lines_in_many_files_are_counted_at_once(spark):
    run = work_path(spark, "word_files")
    lines = spark.createDataFrame([(i, "f", i, "one two") for i in range(40)], "line_id long, file_name string, line_no long, value string")
    lines.repartition(4).write.parquet(f"{run}/in")
    got = stream_jobs.word_count_stream(spark, f"{run}/in", f"{run}/state", f"{run}/ckpt")
    assert {tuple(r) for r in got.collect()} == {("one", 40), ("two", 40)}
    assert spark.read.parquet(f"{run}/state/log").select("batch_id").distinct().count() == 1


def order(orderid, extracted, total):
    return (orderid, 1, None, T0, "Paris", "IF", "75001", "VI", total, 1, 1, extracted)


def test_orders_upsert_stream_with_reapplied_batch(spark):
    run = work_path(spark, "upsert_stream")
    day2 = spark.createDataFrame([order(1, T0 + dt.timedelta(days=2), 2.0)], ORDERS)
    day1 = spark.createDataFrame([order(1, T0 + dt.timedelta(days=1), 1.0), order(2, T0, 5.0)], ORDERS)
    land(day2, f"{run}/in", 0)
    stream_jobs.orders_upsert_stream(spark, f"{run}/in", f"{run}/table", f"{run}/ckpt")
    land(day1, f"{run}/in", 1)
    land(day2, f"{run}/in", 2)
    got = stream_jobs.orders_upsert_stream(spark, f"{run}/in", f"{run}/table", f"{run}/ckpt")
    assert sorted((r.orderid, r.totalprice) for r in got.collect()) == [(1, 2.0), (2, 5.0)]


def test_a_repeated_merge_starts_from_the_same_rows(spark):
    path = work_path(spark, "repeated-merge")
    add = lambda current, batch: batch if current is None else current.unionByName(batch)
    first, second = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2,)], "x int")
    sink = BucketMerge(BucketedTable(path, ["x"], buckets=1), add)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    # After a restart the last batch may come once more.
    again = BucketMerge(BucketedTable(path, ["x"], buckets=1), add)
    again(second, 1)
    assert sorted(r.x for r in again.current(spark).collect()) == [1, 2]
    again(first, 2)
    assert sorted(r.x for r in again.current(spark).collect()) == [1, 1, 2]


def test_corrected_orders_take_their_old_amount_back(spark):
    run = work_path(spark, "corrections")
    version = lambda orderid, month, city, total: (orderid, 1, None, T0, city, "IF", "75001", "VI", total, 1, 1, dt.datetime(2022, month, 2))
    v1, v2, v3 = version(1, 1, "Paris", 10.0), version(1, 2, "paris", 4.5), version(1, 3, None, None)
    job = lambda: {(r.city, r.month.month): (r.booked, r.taken_back) for r in stream_jobs.city_revenue_corrections(spark, f"{run}/in", f"{run}/versions", f"{run}/state", f"{run}/ckpt").collect()}
    # The third version comes before the second, so what it took back from the first has to be undone.
    land(spark.createDataFrame([v1, v3, v3, version(2, 1, "Lille", 0.0)], ORDERS).coalesce(1), f"{run}/in", 0)
    assert job() == {("Paris", 1): (10.0, 0.0), (None, 3): (0.0, 0.0), ("Paris", 3): (0.0, 10.0), ("Lille", 1): (0.0, 0.0)}
    land(spark.createDataFrame([v2, v1], ORDERS).coalesce(1), f"{run}/in", 1)
    assert job() == {("Paris", 1): (10.0, 0.0), ("paris", 2): (4.5, 0.0), ("Paris", 2): (0.0, 10.0), (None, 3): (0.0, 0.0), ("paris", 3): (0.0, 4.5), ("Lille", 1): (0.0, 0.0)}
    land(spark.createDataFrame([], ORDERS), f"{run}/in", 2)
    assert len(job()) == 6


def test_window_counts_set_late_rows_aside(spark):
    rows = [
        order(1, T0 + dt.timedelta(hours=1), 10.0),
        order(2, T0 + dt.timedelta(hours=2), None),
        order(3, T0 + dt.timedelta(days=9), 7.0),
    ]
    rows[2] = rows[2][:3] + (T0 + dt.timedelta(seconds=1),) + rows[2][4:]
    rows.append((4, 1, None, None, "X", None, None, None, 1.0, 1, 1, T0))
    orders = spark.createDataFrame(rows, ORDERS)
    run = work_path(spark, "window_stream")
    land(orders, f"{run}/in", 0)
    got = stream_jobs.order_stream_window_counts(spark, f"{run}/in", f"{run}/state", f"{run}/late", f"{run}/ckpt")
    assert sorted(tuple(r) for r in got.collect()) == [(T0, T0 + dt.timedelta(seconds=5), 2, 10.0)]
    assert [r.orderid for r in spark.read.parquet(f"{run}/late").collect()] == [3]


def test_invoice_ingest_keeps_repeats_across_restart(spark):
    rows = [(1, "536365", "85123A", 'WHITE, "HANGING"', 6, T0, 2.55, 17850, "UK", "invoices_2022-03-01.csv")] * 2
    rows.append((2, "C536379", "D", None, -1, T0, 27.5, None, "UK", "invoices_2022-03-02.csv"))
    df = spark.createDataFrame(rows, INVOICE_LINES)
    run = work_path(spark, "invoice_stream")
    csv_sink(df.filter("row_index = 1"), f"{run}/in/wave=0", header=True)
    stream_jobs.invoice_stream_ingest(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    csv_sink(df.filter("row_index = 2"), f"{run}/in/wave=1", header=True)
    got = stream_jobs.invoice_stream_ingest(spark, f"{run}/in", f"{run}/out", f"{run}/ckpt")
    assert Counter(got.collect()) == Counter(df.collect())
    assert os.path.isdir(f"{run}/ckpt".replace("file:", ""))


def test_city_revenue_stream(spark):
    orders = spark.createDataFrame(
        [order(10, T0, 1.0), order(10, T0 + dt.timedelta(days=1), 1.0)[:4] + ("Lyon",) + order(10, T0, 1.0)[5:11]
         + (T0 + dt.timedelta(days=1),)],
        ORDERS,
    )
    lines = spark.createDataFrame(
        [(1, " 10 ", "p", None, "1.00", "2", "1.50"), (1, " 10 ", "p", None, "1.00", "2", "1.50"),
         (2, "10.0", "p", None, "1.00", "x", "1.00"), (3, "N/A", "p", None, "1.00", "1", "1.00")],
        ORDER_LINES,
    )
    run = work_path(spark, "city_stream")
    stream_jobs.write_current_orders(orders, f"{run}/current")
    land(lines, f"{run}/in", 0)
    got = stream_jobs.city_revenue_stream(spark, f"{run}/in", f"{run}/current", f"{run}/state", f"{run}/ckpt")
    assert [tuple(r) for r in got.collect()] == [("Lyon", 3.0, 2)]


def test_update_log_compaction_keeps_current_values(spark):
    run = work_path(spark, "update_log_compact")
    log = UpdateLog(run, ["k"], compact_every=2)
    plain = UpdateLog(work_path(spark, "update_log_plain"), ["k"], compact_every=0)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "k string, n long")
        log(df, i)
        plain(df, i)
    log(spark.createDataFrame(batches[3], "k string, n long"), 3)
    want = sorted(map(tuple, plain.current(spark).collect()))
    assert want == [("a", 5), ("b", 4), ("c", 3)]
    assert sorted(map(tuple, log.current(spark).collect())) == want


def test_partial_sums_replay_and_compaction(spark):
    from comptoir.streaming.sinks import PartialSums

    def per_key(batch):
        return batch.groupBy("k").agg(F.sum("v").alias("v"), F.count(F.lit(1)).alias("n"))

    sink = PartialSums(work_path(spark, "partial_sums"), ["k"], per_key, compact_every=2)
    batches = [[("a", 1), ("b", None)], [("a", 2)], [("b", 3), ("c", None)], [("a", 4)]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "k string, v long"), i)
    sink(spark.createDataFrame(batches[2], "k string, v long"), 2)
    got = {r.k: (r.v, r.n) for r in sink.current(spark).collect()}
    assert got == {"a": (7, 3), "b": (3, 2), "c": (None, 1)}


def test_replayed_compaction_batch_changes_nothing(spark, tmp_path):
    """A restart may hand over the batch that ended a compaction period once more."""
    from comptoir.streaming.sinks import PartialSums, UpdateLog

    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Stateful streams run their batches without adaptive execution.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for sink in (UpdateLog(str(tmp_path / "log"), ["k"], 2), PartialSums(str(tmp_path / "sums"), ["k"], lambda b: b, 2)):
            batches = [spark.createDataFrame([("a", n), ("b", 10 * n)], "k string, v long") for n in (1, 2, 3, 4)]
            for n, batch in enumerate(batches):
                sink(batch, n)
            before = sorted(map(tuple, sink.current(spark).collect()))
            sink(batches[3], 3)
            assert sorted(map(tuple, sink.current(spark).collect())) == before
            assert before == ([("a", 4), ("b", 40)] if isinstance(sink, UpdateLog) else [("a", 10), ("b", 100)])
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
