"""Structured Streaming jobs over folders where new files land.

Every job reads new files of a landing folder with a declared schema, keeps
its progress in a checkpoint folder, and writes through an exactly-once sink,
so it can be stopped at any point and started again with the same checkpoint
without losing or repeating data. Each call processes what is available, then
stops; scheduling the calls (or running with a processing-time trigger) is up
to the caller.

All that has landed is one micro-batch, unless ``files_per_trigger`` sets a
limit. Every micro-batch costs a pass over the state or the table that it
changes, so that many small ones cost far more than a few large ones.

Running word counts keep their state in the
checkpoint; on a large cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives off-heap and is checkpointed incrementally.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.casts import lenient_bigint
from comptoir.functions.time import micros_between, time_bucket
from comptoir.operators.buckets import DEFAULT_BUCKETS, BucketedTable
from comptoir.operators.merge import merge_latest
from comptoir.operators.tokens import word_count
from comptoir.plans.addresses import change_rows, latest_address_versions, present_addresses, versioned_addresses
from comptoir.plans.sales import current_orders, line_amount, order_bookings, order_total_units
from comptoir.sources.files import lossless_read_options
from comptoir.sources.schemas import ADDRESS_CHANGES, ADDRESS_VALUES, INVOICE_LINES, ORDER_LINES, ORDERS, TEXT_LINES
from comptoir.streaming.sinks import BucketMerge, DeliverOnce, PartialSums, UpdateLog, run_until_caught_up


def _parquet_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None) -> DataFrame:
    """New Parquet files under ``source`` (sub-folders included), with exactly the declared columns."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select(*schema.fieldNames())


def word_count_stream(
    spark: SparkSession, source: str, state: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Running token counts over text lines landing as Parquet files; returns the counts so far."""
    lines = _parquet_stream(spark, source, TEXT_LINES, files_per_trigger)
    log = UpdateLog(state, ["word"])
    run_until_caught_up(word_count(lines, "value").writeStream.outputMode("update").foreachBatch(log), checkpoint)
    return log.current(spark).select("word", "n")


def order_line_stream_dedup(
    spark: SparkSession, source: str, output: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Deliver every order line id once to a Parquet table, across restarts; returns the table."""
    lines = _parquet_stream(spark, source, ORDER_LINES, files_per_trigger)
    deliver = DeliverOnce(output, "orderlineid")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(each_batch), checkpoint)
    return spark.read.schema(ORDER_LINES).parquet(output).select(*ORDER_LINES.fieldNames())


def city_revenue_stream(
    spark: SparkSession,
    source: str,
    current_orders_table: str,
    state: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running revenue and line count per order city as order lines stream in.

    Lines count once per line id; those counted are listed under ``state``, and
    no streaming state is kept. Each micro-batch of new lines is handled as a batch: amounts
    are summed per order first (map-side, so a large order is one row before
    any shuffle), joined to ``current_orders_table`` (the current version of
    every order, see ``write_current_orders``) and summed per city; these
    per-batch partial sums are logged by batch id and added up.
    """
    lines = _parquet_stream(spark, source, ORDER_LINES, files_per_trigger)
    lines = lines.select("orderlineid", lenient_bigint("orderid").alias("orderid"), line_amount().alias("amount_m"))
    count_once = DeliverOnce(f"{state.rstrip('/')}/lines", "orderlineid")

    def per_city(batch: DataFrame) -> DataFrame:
        per_order = (
            batch.filter(F.col("orderid").isNotNull())
            .groupBy("orderid")
            .agg(F.sum("amount_m").alias("amount_m"), F.count(F.lit(1)).alias("lines"))
        )
        joined = per_order.join(batch.sparkSession.read.parquet(current_orders_table), "orderid")
        return joined.groupBy("city").agg(F.sum("amount_m").alias("amount_m"), F.sum("lines").alias("lines"))

    totals = PartialSums(state, ["city"], per_city)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        totals(count_once(batch, batch_id), batch_id)

    run_until_caught_up(lines.writeStream.foreachBatch(each_batch), checkpoint)
    return totals.current(spark).select(
        "city",
        F.col("amount_m").cast("double").alias("revenue"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def write_current_orders(orders: DataFrame, output: str) -> DataFrame:
    """Write the current version of every order (orderid, city) once, for joining to a stream."""
    current_orders(orders, ["city"]).write.mode("overwrite").parquet(output)
    return orders.sparkSession.read.parquet(output)


def order_stream_window_counts(
    spark: SparkSession,
    source: str,
    state: str,
    late_output: str,
    checkpoint: str,
    lateness_seconds: int = 7 * 86_400,
    window: str = "5 seconds",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Orders and order value per window of order time as exports stream in; late exports set aside.

    An export is late when it left the source more than ``lateness_seconds``
    after the order was placed; rows without an order time are dropped. Each
    micro-batch is read once: its late rows go to ``late_output`` (one folder
    per batch id) and its on-time rows are counted per epoch-aligned window
    as partial sums, also logged by batch id. Window totals are the sums of
    the partials, so no state store or watermark is needed and a late-arriving
    on-time row is never dropped; a replayed batch rewrites its own folders.
    """
    orders = _parquet_stream(spark, source, ORDERS, files_per_trigger).filter(F.col("orderdate").isNotNull())
    tagged = orders.withColumn("late", micros_between("orderdate", "extracted_at") > F.lit(lateness_seconds * 1_000_000))

    def per_window(batch: DataFrame) -> DataFrame:
        on_time = batch.filter(~F.col("late"))
        counts = on_time.groupBy(time_bucket("orderdate", window).alias("w")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum(order_total_units("totalprice")).alias("total_m")
        )
        return counts.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "total_m"
        )

    totals = PartialSums(state, ["window_start", "window_end"], per_window)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            late = batch.filter(F.col("late")).drop("late")
            late.write.mode("overwrite").parquet(f"{late_output.rstrip('/')}/batch_id={batch_id}")
            totals(batch, batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(tagged.writeStream.foreachBatch(each_batch), checkpoint)
    return totals.current(spark).select(
        "window_start",
        "window_end",
        "orders",
        F.col("total_m").cast("double").alias("value"),
    )


def invoice_stream_ingest(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Append every row of every daily invoice CSV landing in ``landing`` to the Parquet table ``target``.

    The file sink records committed files in its own log, so a restart neither
    loses nor duplicates rows. Returns the target table.
    """
    options = lossless_read_options()
    stream = (
        spark.readStream.schema(INVOICE_LINES)
        .options(**options)
        .option("maxFilesPerTrigger", files_per_trigger)
        .csv(landing)
        .select(*INVOICE_LINES.fieldNames())
    )
    run_until_caught_up(stream.writeStream.format("parquet").option("path", target).outputMode("append"), checkpoint)
    return spark.read.parquet(target)


def address_change_stream_merge(
    spark: SparkSession,
    addresses: DataFrame,
    source: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Apply a streamed address change feed to the dump; returns the current address table.

    The table keeps, per id, the version (change time and id) of its last
    applied change and a tombstone for deletions, so changes arriving out of
    time order are resolved exactly as if they had arrived in order.
    """

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        return merge_latest(
            current, change_rows(batch), ["id_bano"], ["changed_at", "change_id"], ["change_type", *ADDRESS_VALUES]
        )

    # The table starts as one row per address id (copies in the dump collapse here, once).
    sink = BucketMerge(BucketedTable(table, ["id_bano"], buckets), merge, initial=latest_address_versions(versioned_addresses(addresses)))
    sink.prepare(spark)
    changes = _parquet_stream(spark, source, ADDRESS_CHANGES, files_per_trigger)
    run_until_caught_up(changes.writeStream.foreachBatch(sink), checkpoint)
    return present_addresses(sink.current(spark))


def orders_upsert_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Upsert order exports landing as files into a table keyed by order id, the latest export winning.

    Each micro-batch rewrites only the buckets of ``table`` that hold its orders.
    """
    stored = BucketedTable(table, ["orderid"], buckets)

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        columns = [c for c in ORDERS.fieldNames() if c != "orderid"]
        merged = merge_latest(current, batch, ["orderid"], ["extracted_at"], columns, stored.bucket())
        return merged.select(*ORDERS.fieldNames(), *(c for c in merged.columns if c == "bucket"))

    sink = BucketMerge(stored, merge)
    exports = _parquet_stream(spark, landing, ORDERS, files_per_trigger)
    run_until_caught_up(exports.writeStream.foreachBatch(sink), checkpoint)
    return sink.current(spark)


def city_revenue_corrections(
    spark: SparkSession,
    source: str,
    versions: str,
    state: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Revenue booked and taken back per city and month while order exports stream in.

    A corrected order takes its old amount back from its old city (see
    ``order_bookings``). Exports may come late, twice and in any order, so a
    new version can change what later ones take back. ``versions`` therefore
    keeps every version seen. Each micro-batch adds its own, which rewrites
    only the buckets of its orders, and logs the difference between the
    bookings of these orders after and before. The sums of all differences are
    the totals; months and cities whose bookings have all been undone drop out.
    """
    columns = ["orderid", "extracted_at", "city", "totalprice"]
    table = BucketedTable(versions, ["orderid"], buckets)
    totals = PartialSums(state, ["city", "month"], lambda differences: differences)

    def with_new(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else current.select(*columns).unionByName(batch)
        return rows.dropDuplicates(["orderid", "extracted_at"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = table.merge(batch, batch_id, with_new)
            if not touched:
                return
            signed = []
            for sign, before in ((1, batch_id + 1), (-1, batch_id)):
                rows = table.read(spark, before, touched)
                if rows is not None:
                    booked = order_bookings(rows.join(batch.select("orderid").distinct(), "orderid", "left_semi"))
                    signed.append(booked.select("city", "month", *(F.col(c) * sign for c in ("booked", "taken_back")), F.lit(sign)).toDF("city", "month", "booked", "taken_back", "entries"))
            changes = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
            sums = [F.sum(c).cast(kind).alias(c) for c, kind in (("booked", "decimal(38,8)"), ("taken_back", "decimal(38,8)"), ("entries", "long"))]
            totals(changes.groupBy("city", "month").agg(*sums), batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(_parquet_stream(spark, source, ORDERS, files_per_trigger).writeStream.foreachBatch(each_batch), checkpoint)
    current = totals.current(spark).filter("entries > 0")
    return current.select("city", "month", F.col("booked").cast("double").alias("booked"), F.col("taken_back").cast("double").alias("taken_back"))
