"""Alerts about customers that have stopped ordering, while the export streams in.

A versioned store keeps a few numbers per name.  Every trigger compares them with
the latest arrival so far, so an alert is given as soon as any later batch shows
that the name has been silent for too long, not when the customer comes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import line_amount
from ledgerline.functions.text import split_items
from ledgerline.operators.reshape import list_length
from ledgerline.operators.validate import rejection_reason
from ledgerline.plans.normalize import _VALID, _positions_sql
from ledgerline.schema import LIST_FIELDS, MONEY
from ledgerline.session import checkpointed
from ledgerline.sources.export import LINE_KEY
from ledgerline.sources.tablestore import TableStore, spooled
from ledgerline.streaming.export_stream import EPOCHS, _committed, _ensure, _run

QUIET_DAYS = 180
_DAY = 86_400_000_000  # microseconds

ALERTS, NAMES = "quiet_customers", "customer_arrivals"
_TOTAL = T.DecimalType(38, 2)
_SCHEMAS = {
    ALERTS: T.StructType([
        T.StructField("Name", T.StringType()), T.StructField("LastReceivedAt", T.TimestampType()),
        T.StructField("Lines", T.LongType()), T.StructField("QuotedTotal", _TOTAL)]),
    # Each name's last arrival, its lines and their total by then, and whether its silence since was reported.
    NAMES: T.StructType([
        T.StructField("Name", T.StringType()), T.StructField("at", T.LongType()), T.StructField("Lines", T.LongType()),
        T.StructField("total", _TOTAL), T.StructField("reported", T.BooleanType())]),
    # The latest arrival by each trigger, rejected lines included.
    EPOCHS: T.StructType([T.StructField("epoch", T.LongType()), T.StructField("now", T.LongType())]),
}


def quoted_total() -> Column:
    """The exact sum of price times quantity over an export line's aligned positions."""
    items = F.slice(F.arrays_zip(split_items("ProductUnitPrice").alias("price"),
                                 split_items("QuantityOrderded").alias("quantity")), F.lit(1), list_length(LIST_FIELDS))
    return F.aggregate(items, F.lit(0).cast("decimal(38,2)"), lambda total, item: (
        total + line_amount(item["price"].cast(MONEY), item["quantity"].cast("bigint"))).cast("decimal(38,2)"))


def _silences(names: DataFrame, arrived: DataFrame, now: int | None, quiet: int) -> DataFrame:
    """What is known of each name, then its new arrivals, each ``silent`` if a silence follows it.

    ``Lines`` and ``total`` run up to the arrival; a name's last row is its ``newest``.
    Lines that arrive out of order count at the latest arrival known before.
    """
    new = arrived.where("valid").groupBy("Name", "at").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("amount").alias("total"))
    rows = names.withColumn("known", F.lit(True)).unionByName(
        new.withColumns({"reported": F.lit(False), "known": F.lit(False)}))
    name = Window.partitionBy("Name")
    last = F.max(F.when(F.col("known"), F.col("at"))).over(name)
    rows = rows.withColumns({"last": last, "reported": F.max("reported").over(name)}).select(
        "Name", "known", F.greatest("at", "last").alias("at"), "Lines", "total",
        (F.col("reported") & (F.col("at") <= F.col("last"))).alias("reported"))
    in_order = name.orderBy(F.desc("known"), "at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("Name", "at", F.sum("Lines").over(so_far).alias("Lines"), F.sum("total").over(so_far).alias("total"),
                       "reported", F.lead("at").over(in_order).alias("next"))
    return rows.select("Name", "at", "Lines", "total", "reported", F.col("next").isNull().alias("newest"), (
        ~F.col("reported") & (F.coalesce("next", F.lit(now)) - F.col("at") > quiet)).alias("silent"))


def stream_quiet_customers(stream: DataFrame, output: str, checkpoint: str, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """One row per silence of more than ``quiet_days`` days, with what the customer was worth by then.

    Time is the latest arrival so far, rejected lines included.  Alerts are
    appended to the store at ``output`` once and never changed.
    """
    store = TableStore(stream.sparkSession, output)
    _ensure(store, _SCHEMAS)

    def process(batch: DataFrame, epoch: int) -> None:
        if _committed(store, epoch):
            return
        valid = rejection_reason().isNull()
        arrived = spooled(batch.select(
            "Name", F.unix_micros("received_at").alias("at"), valid.alias("valid"),
            F.when(valid, quoted_total()).alias("amount")), "arrivals", store.spark)
        now = arrived.select("at").unionAll(store.read(EPOCHS, _SCHEMAS[EPOCHS]).select("now")).agg(F.max("at")).first()[0]
        rows = checkpointed(_silences(store.read(NAMES, _SCHEMAS[NAMES]), arrived, now, quiet_days * _DAY))
        store.commit(
            replace={NAMES: rows.where("newest").select(
                "Name", "at", "Lines", "total", (F.col("reported") | F.col("silent")).alias("reported"))},
            append={ALERTS: rows.where("silent").select(
                "Name", F.timestamp_micros("at").alias("LastReceivedAt"), "Lines", F.col("total").alias("QuotedTotal")),
                EPOCHS: store.spark.createDataFrame([(epoch, now)], _SCHEMAS[EPOCHS])},
            schemas=_SCHEMAS)

    _run(stream.dropDuplicates(list(LINE_KEY)).writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    return store.read(ALERTS, _SCHEMAS[ALERTS]).orderBy("Name", "LastReceivedAt")


STREAM_QUIET_CUSTOMERS_SQL = f"""
WITH {_VALID}, {_positions_sql(LIST_FIELDS, 'u')},
a AS (SELECT batch_id, line_no, sum(CAST(ProductUnitPrice AS DECIMAL(18,2)) * CAST(QuantityOrderded AS BIGINT)) AS amount
      FROM u GROUP BY batch_id, line_no),
t AS (SELECT v.Name, v.received_at, count(*) AS n, sum(a.amount) AS amount
      FROM v JOIN a ON v.batch_id = a.batch_id AND v.line_no = a.line_no GROUP BY v.Name, v.received_at),
s AS (SELECT Name, received_at, sum(n) OVER w AS Lines, sum(amount) OVER w AS total,
             coalesce(lead(received_at) OVER w, (SELECT max(received_at) FROM export_lines)) AS until
      FROM t WINDOW w AS (PARTITION BY Name ORDER BY received_at))
SELECT Name, received_at AS LastReceivedAt, CAST(Lines AS BIGINT) AS Lines, CAST(total AS DECIMAL(38,2)) AS QuotedTotal
FROM s WHERE until - received_at > INTERVAL 180 DAY ORDER BY Name, received_at
"""
