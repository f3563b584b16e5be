"""Streaming the export: batches are read as they land and processed exactly once.

Sources are any streaming DataFrame with the export columns (a file landing
folder read with ``readStream``, a message bus, ...).  Two patterns are used:

* built-in stateful operators where they fit: ``dropDuplicates`` on the line
  key keeps seen keys in the state store, and running per-name aggregates
  live there too; progress and state are in the query's checkpoint folder;
* ``foreachBatch`` where each micro-batch must change several tables at once
  or needs a rule the built-in watermark cannot state.  Copies of a line are
  still dropped upstream by ``dropDuplicates`` (state store), so a
  micro-batch only carries new lines; each micro-batch is then one atomic
  commit of a versioned store that also records its epoch number, and a
  micro-batch replayed after a failure finds its epoch recorded and adds
  nothing.

Jobs run with the ``availableNow`` trigger: they consume what has landed,
then stop; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import parse_compact_date, utc_date
from ledgerline.functions.money import line_amount, round_money
from ledgerline.operators.reshape import unnest_linked_lists
from ledgerline.operators.validate import rejection_reason
from ledgerline.plans import merge
from ledgerline.plans.normalize import FACT_LISTS
from ledgerline.session import checkpointed, settings, shuffle_partitions
from ledgerline.schema import EXPORT_LINES
from ledgerline.sources.export import EXPORT_COLUMNS, LINE_KEY
from ledgerline.sources.tablestore import TableStore, spooled

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"

EPOCHS = "stream_epochs"
SEEN_BATCHES = "stream_seen_batches"
_EPOCHS_SCHEMA = T.StructType([T.StructField("epoch", T.LongType())])
_SEEN_BATCHES_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampType())])


def read_landed_export(spark: SparkSession, landing: str, files_per_trigger: int = 64,
                       schema: T.StructType = EXPORT_LINES) -> DataFrame:
    """Stream the export files landing in ``landing`` (Parquet), oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing).select(*EXPORT_COLUMNS))


def _run(writer) -> None:
    # Seen line keys are kept for ever, so the state must not have to fit in memory.
    # Every trigger opens and saves each partition of the state, however little is
    # in it, so there are about as many as cores (or eight), not one per shuffle partition.
    # A trigger saves what it changed in a partition as one file; whole copies
    # of the state are saved in the background.
    # A restarted query keeps the provider and the partitions that its checkpoint names.
    spark = SparkSession.active()
    partitions = min(shuffle_partitions(spark), max(8, spark.sparkContext.defaultParallelism))
    with settings(spark, {_STATE_PROVIDER: _ROCKSDB, _CHANGELOG: "true", _PARTITIONS: str(partitions)}):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _fact_positions_with_price(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Order positions cut as in the fact, with the price item at the same position (or null)."""
    exploded = unnest_linked_lists(lines, (*FACT_LISTS, "ProductUnitPrice"), cut_columns=FACT_LISTS,
                                   keep=keep)
    return exploded.select(
        *keep, "Position", "ProductName",
        parse_compact_date("OrderDate").alias("OrderDate"),
        F.col("QuantityOrderded").cast("bigint").alias("QuantityOrdered"),
        F.col("ProductUnitPrice").cast("decimal(18,2)").alias("Price"),
    )


# -- built-in stateful operators ----------------------------------------------

def stream_distinct_lines(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Emit each (batch_id, line_no) once over the whole stream into Parquet at ``output``.

    The seen keys live in the state store, so a copy is dropped whenever it
    arrives; the file sink's log makes the output exactly-once across restarts.
    """
    distinct = stream.dropDuplicates(list(LINE_KEY))
    _run(distinct.writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return stream.sparkSession.read.schema(EXPORT_LINES).parquet(output)


def _latest_per_key(changelog: DataFrame, key: str) -> DataFrame:
    latest = F.max_by(F.struct(*[c for c in changelog.columns if c not in (key, "_epoch")]),
                      F.col("_epoch"))
    return changelog.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


def _append_updates(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(path)
    return write


def stream_customer_totals(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running positions, units and quoted revenue per customer name.

    The per-name totals are streaming aggregation state; each trigger appends
    the names it changed, tagged with the trigger number, to ``output``; the
    latest row per name is the current total.  A replayed trigger rewrites
    identical rows, so reading the latest is unaffected.
    """
    valid = stream.dropDuplicates(list(LINE_KEY)).where(rejection_reason().isNull())
    positions = _fact_positions_with_price(valid, ("Name",))
    totals = positions.groupBy("Name").agg(
        F.count(F.lit(1)).alias("Positions"), F.sum("QuantityOrdered").alias("Units"),
        F.sum(line_amount("Price", "QuantityOrdered")).alias("Exact"))
    _run(totals.writeStream.outputMode("update").foreachBatch(_append_updates(output))
         .option("checkpointLocation", checkpoint))
    spark = stream.sparkSession
    return _latest_per_key(spark.read.parquet(output), "Name").select(
        "Name", F.col("Positions").cast("bigint"), F.col("Units").cast("bigint"),
        round_money("Exact", 2).alias("QuotedTotal")).orderBy("Name")


def stream_first_seen_customers(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Each customer name with the first batch (by arrival, then batch_id) that held it.

    Only the seen line keys are streaming state.  Each trigger appends what it
    brought of each name, tagged with the trigger number, to ``output``; a
    replayed trigger appends the same rows again, which count once.  ``min``
    over (received_at, batch_id) does not depend on arrival order, so a late
    batch that arrives after later-created ones still resolves right.
    """
    def process(batch: DataFrame, epoch: int) -> None:
        _append_updates(output)(batch.groupBy("Name").agg(
            F.min(F.struct("received_at", "batch_id")).alias("first"), F.count(F.lit(1)).alias("Lines")), epoch)

    valid = stream.dropDuplicates(list(LINE_KEY)).where(rejection_reason().isNull())
    _run(valid.select("Name", "received_at", "batch_id").writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    brought = stream.sparkSession.read.parquet(output).dropDuplicates(["Name", "_epoch"])
    return brought.groupBy("Name").agg(F.min("first").alias("first"), F.sum("Lines").alias("Lines")).select(
        "Name", F.col("first.batch_id").alias("FirstBatchID"),
        F.col("first.received_at").alias("FirstReceivedAt"), "Lines").orderBy("Name")


# -- micro-batches committed to a versioned store --------------------------------

def _committed(store: TableStore, epoch: int) -> bool:
    epochs = store.read(EPOCHS, _EPOCHS_SCHEMA)
    return epochs.where(F.col("epoch") == epoch).limit(1).count() > 0


def _arrived(batch: DataFrame, store: TableStore) -> DataFrame:
    """The lines of a micro-batch, computed once and read in the store's session.

    A stream's own session runs without adaptive execution, so there each small
    join would take as many tasks as a large one.
    """
    return spooled(batch, "arrived-lines", store.spark)


def _epoch_row(store: TableStore, epoch: int) -> DataFrame:
    return store.spark.createDataFrame([(epoch,)], _EPOCHS_SCHEMA)


def _ensure(store: TableStore, tables: dict[str, T.StructType]) -> None:
    have = set(store.tables())
    missing = {n: store.spark.createDataFrame([], s) for n, s in tables.items() if n not in have}
    if missing:
        store.commit(replace=missing)


HOURLY_SCHEMA = T.StructType([
    T.StructField("WindowStart", T.TimestampType()), T.StructField("Batches", T.LongType()),
    T.StructField("Lines", T.LongType()), T.StructField("RejectedLines", T.LongType()),
    T.StructField("Positions", T.LongType())])


def stream_hourly_arrivals(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Batches, lines, rejected lines and order positions arriving per UTC hour.

    Each micro-batch counts only lines (and batches) not seen before, then
    commits its per-hour partial counts together with the seen keys, so the
    per-hour sums of the partials are exact however batches are split or
    repeated.
    """
    _ensure(store, {EPOCHS: _EPOCHS_SCHEMA, SEEN_BATCHES: _SEEN_BATCHES_SCHEMA,
                    "hourly_partials": HOURLY_SCHEMA})

    def process(batch: DataFrame, epoch: int) -> None:
        if _committed(store, epoch):
            return
        hour = F.window("received_at", "1 hour").start.alias("WindowStart")
        # Lines are counted from a few numbers each; their texts are not kept.
        tagged = checkpointed(batch.select(
            "batch_id", "line_no", "received_at", hour,
            rejection_reason().isNotNull().alias("rejected"),
            F.least(*[F.size(F.split(c, ";", -1)) for c in FACT_LISTS]).alias("n"))
            .withColumn("n", F.when(~F.col("rejected"), F.col("n"))))
        seen_batches = store.read(SEEN_BATCHES, _SEEN_BATCHES_SCHEMA).select("batch_id")
        new_batches = (tagged.select("batch_id", "received_at").distinct()
                       .join(seen_batches, "batch_id", "left_anti"))
        batch_counts = new_batches.groupBy(
            F.window("received_at", "1 hour").start.alias("WindowStart")).agg(
            F.count(F.lit(1)).alias("Batches"))
        line_counts = tagged.groupBy("WindowStart").agg(
            F.count(F.lit(1)).alias("Lines"),
            F.sum(F.col("rejected").cast("long")).alias("RejectedLines"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("Positions"))
        partial = line_counts.join(batch_counts, "WindowStart", "left").select(
            "WindowStart", F.coalesce("Batches", F.lit(0)).alias("Batches"), "Lines",
            "RejectedLines", "Positions")
        store.commit(append={EPOCHS: _epoch_row(store, epoch), SEEN_BATCHES: new_batches,
                             "hourly_partials": partial},
                     schemas={EPOCHS: _EPOCHS_SCHEMA, SEEN_BATCHES: _SEEN_BATCHES_SCHEMA,
                              "hourly_partials": HOURLY_SCHEMA})

    distinct = stream.dropDuplicates(list(LINE_KEY))
    _run(distinct.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    partials = store.read("hourly_partials", HOURLY_SCHEMA)
    return partials.groupBy("WindowStart").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("Batches", "Lines", "RejectedLines",
                                                      "Positions")]
    ).where(F.col("Lines") > 0).orderBy("WindowStart")


DAILY_SCHEMA = T.StructType([
    T.StructField("Region", T.StringType()), T.StructField("OrderDate", T.DateType()),
    T.StructField("Lines", T.LongType()), T.StructField("Exact", T.DecimalType(38, 2))])
BATCH_CUTOFFS = "batch_cutoffs"
_BATCH_CUTOFFS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("Cutoff", T.DateType())])
LATE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("DroppedPositions", T.LongType())])
DAILY_LISTS = ("ProductName", "ProductUnitPrice", "QuantityOrderded", "OrderDate")


def stream_daily_region_sales(stream: DataFrame, store: TableStore, checkpoint: str,
                              allowed_lateness_days: int = 35) -> DataFrame:
    """Daily revenue per region at quoted prices, dropping positions that arrive too late.

    A batch's cut-off is set when it is first seen, also for lines that later
    triggers bring: the UTC date of the latest arrival among batches processed
    before it, minus the allowed lateness; positions dated before it are dropped and counted per batch in the side
    table ``late_positions``.  Spark's watermark compares one column with its
    own maximum, while this rule compares order dates with arrival times, so
    the latest arrival is carried between micro-batches in the store.
    """
    _ensure(store, {EPOCHS: _EPOCHS_SCHEMA, BATCH_CUTOFFS: _BATCH_CUTOFFS_SCHEMA,
                    "daily_partials": DAILY_SCHEMA, "late_positions": LATE_SCHEMA})

    def process(batch: DataFrame, epoch: int) -> None:
        if _committed(store, epoch):
            return
        consumed = _arrived(batch, store)
        fresh = consumed.where(rejection_reason().isNull())
        seen = store.read(BATCH_CUTOFFS, _BATCH_CUTOFFS_SCHEMA)
        before = seen.select(F.max("received_at")).first()[0]
        arrivals = consumed.select("batch_id", "received_at").distinct().join(
            seen, "batch_id", "left_anti")
        earlier = Window.orderBy("received_at", "batch_id").rowsBetween(
            Window.unboundedPreceding, -1)
        # One narrow row per batch of this micro-batch, not per line.
        prior = F.max("received_at").over(earlier)
        if before is not None:
            prior = F.greatest(F.coalesce(prior, F.lit(before)), F.lit(before))
        arrivals = arrivals.select("batch_id", "received_at", F.date_sub(
            utc_date(prior), allowed_lateness_days).alias("Cutoff"))
        cutoffs = arrivals.unionByName(seen).select("batch_id", F.col("Cutoff").alias("_cutoff"))
        positions = unnest_linked_lists(fresh, DAILY_LISTS, keep=("batch_id", "Region"))
        positions = positions.join(cutoffs, "batch_id").select(
            "batch_id", "Region", parse_compact_date("OrderDate").alias("OrderDate"),
            line_amount(F.col("ProductUnitPrice").cast("decimal(18,2)"),
                        F.col("QuantityOrderded").cast("bigint")).alias("Amount"),
            (F.col("_cutoff").isNotNull()
             & (parse_compact_date("OrderDate") < F.col("_cutoff"))).alias("late"))
        positions = checkpointed(positions)
        kept = positions.where(~F.col("late")).groupBy("Region", "OrderDate").agg(
            F.count(F.lit(1)).alias("Lines"), F.sum("Amount").alias("Exact"))
        late = positions.where("late").groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("DroppedPositions"))
        store.commit(append={EPOCHS: _epoch_row(store, epoch),
                             BATCH_CUTOFFS: arrivals, "daily_partials": kept,
                             "late_positions": late},
                     schemas={EPOCHS: _EPOCHS_SCHEMA, BATCH_CUTOFFS: _BATCH_CUTOFFS_SCHEMA,
                              "daily_partials": DAILY_SCHEMA, "late_positions": LATE_SCHEMA})

    distinct = stream.dropDuplicates(list(LINE_KEY))
    _run(distinct.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    partials = store.read("daily_partials", DAILY_SCHEMA)
    return partials.groupBy("Region", "OrderDate").agg(
        F.sum("Lines").cast("bigint").alias("Lines"),
        round_money(F.sum("Exact"), 2).alias("Total")).orderBy("Region", "OrderDate")


def stream_merge(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Merge every micro-batch of export lines into ``store`` (one atomic commit each)."""
    merge.ensure_tables(store)

    def process(batch: DataFrame, epoch: int) -> None:
        # The merge skips lines it has already recorded, so a replay adds nothing.
        merge.merge_lines(_arrived(batch, store), store)

    distinct = stream.dropDuplicates(list(LINE_KEY))
    _run(distinct.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))


def merged_order_lines(store: TableStore) -> DataFrame:
    """Every order line added by merges, with the export position it came from."""
    positions = store.read(merge.MERGED_POSITIONS, merge.MERGED_POSITIONS_SCHEMA)
    details = store.read("shop_order_details")
    return positions.join(details, "OrderID").select(
        *LINE_KEY, "Position", "OrderID", "CustomerID", "ProductID", "OrderDate",
        "QuantityOrdered").orderBy(*LINE_KEY, "Position")
