"""Trade streams whose answer also holds for trades that arrive very late.

Both jobs keep what they have seen as Parquet, by hour of event or arrival time,
instead of in a state store with an expiry.  A micro-batch reads back only the
hours its own rows fall into, so a late trade costs a read of its hour and is
never dropped.  Every micro-batch writes folders of its own and ignores them when
it reads, so a batch that runs again after a failure gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tickyard.functions.timecols import NS_PER_MIN, floor_div
from tickyard.operators.common import TRADE_ORDER
from tickyard.operators.quality import id_label

HOUR_US = 3_600_000_000
STORED = [StructField("hour", LongType()), StructField("batch", LongType())]


def _sink(stream: DataFrame, path: str, checkpoint: str, rows: Callable[[DataFrame, int], DataFrame]) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = rows(batch, batch_id).withColumn("batch", F.lit(batch_id).cast("long"))
        out = out.write.partitionBy("hour", "batch").option("partitionOverwriteMode", "dynamic")
        out.mode("overwrite").parquet(path)

    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return query.trigger(availableNow=True).start()


def _stored(spark: SparkSession, path: str, schema: StructType, batch_id: int, hours: DataFrame) -> DataFrame:
    """Rows that earlier micro-batches stored in the given hours.

    Only the folders of these hours are listed, however many there are."""
    columns = StructType([*schema.fields, *STORED])
    wanted = [str(r[0]) for r in hours.distinct().collect()]  # hours of one micro-batch: a handful of numbers
    folders = f"{path}/hour={{{','.join(wanted)}}}"
    try:
        stored = spark.read.schema(columns).option("basePath", path).parquet(folders)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)  # nothing is stored for these hours yet
    return stored.where(F.col("batch") < F.lit(batch_id))


# -- duplicate removal -----------------------------------------------------------------


def deliver_unique(stream: DataFrame, path: str, checkpoint: str, delay_us: int = 60_000_000) -> StreamingQuery:
    """Append trades to ``path`` without copies of a (sym, tradeId) within ``delay`` on ``time``.

    Copies that follow each other within ``delay`` give one row, and a trade with a
    delivered copy within ``delay`` is left out, however late it comes.
    """
    schema = stream.schema

    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        us = F.unix_micros("time")
        order = Window.partitionBy("sym", "tradeId").orderBy("time", *TRADE_ORDER)
        first = batch.withColumn("_before", F.lag(us).over(order)).where(F.col("_before").isNull() | (us - F.col("_before") > delay_us))
        near = batch.select(F.explode(F.array(floor_div(us - delay_us, HOUR_US), floor_div(us + delay_us, HOUR_US))))
        seen = _stored(batch.sparkSession, path, schema, batch_id, near).select(
            F.col("sym").alias("_sym"), F.col("tradeId").alias("_id"), F.unix_micros("time").alias("_us")
        )
        copy = (F.col("sym") == F.col("_sym")) & (F.col("tradeId") == F.col("_id")) & (F.abs(us - F.col("_us")) <= delay_us)
        return first.drop("_before").join(seen, copy, "left_anti").withColumn("hour", floor_div(us, HOUR_US))

    return _sink(stream, path, checkpoint, rows)


def unique_trades(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What ``deliver_unique`` has delivered so far."""
    return spark.read.schema(StructType([*schema.fields, *STORED])).parquet(path).select(*schema.names)


# -- trade-id audit --------------------------------------------------------------------

AUDIT = StructType(
    [
        StructField("sym", StringType()),
        StructField("tradeId", LongType()),
        StructField("fhRecvTimeUtcNs", LongType()),
        StructField("fhSeqNo", LongType()),
        StructField("minute", LongType()),
        StructField("place", IntegerType()),
        StructField("previousId", LongType()),
    ]
)


def _newest(stored: DataFrame, before: int | None = None) -> DataFrame:
    """The last written version of every symbol's minutes, and all rows of micro-batch ``before``."""
    batch, minute = F.col("batch"), Window.partitionBy("sym", "minute")
    earlier = batch if before is None else F.when(batch < before, batch)
    newest = stored.withColumn("_newest", F.max(earlier).over(minute))
    kept = batch == F.col("_newest")
    return newest.where(kept if before is None else kept | (batch == before)).drop("_newest")


def audit_arrivals(stream: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Store every trade with the id that arrived before it within its symbol and minute.

    A micro-batch writes the minutes it touches anew, a late trade thus only its own.
    """

    def rows(batch: DataFrame, batch_id: int) -> DataFrame:
        ns = F.col("fhRecvTimeUtcNs")
        new = batch.select("sym", *TRADE_ORDER, floor_div(ns, NS_PER_MIN).alias("minute"), F.lit(batch_id).cast("long").alias("batch"))
        hour = floor_div("minute", 60)
        stored = _stored(batch.sparkSession, path, AUDIT, batch_id, new.select(hour))
        old = stored.join(new.select("sym", "minute").distinct(), ["sym", "minute"], "left_semi")
        order = Window.partitionBy("sym", "minute").orderBy(*TRADE_ORDER)
        both = _newest(new.unionByName(old.select(*new.columns)), batch_id)
        both = both.withColumn("place", F.row_number().over(order)).withColumn("previousId", F.lag("tradeId").over(order))
        return both.select(*AUDIT.names, hour.alias("hour"))

    return _sink(stream, path, checkpoint, rows)


def audited_trades(spark: SparkSession, path: str) -> DataFrame:
    """Labels of every trade that ``audit_arrivals`` has stored.

    The first trade of a minute follows the last id of the symbol's minute before,
    handed over through one row per symbol and minute.
    """
    rows = _newest(spark.read.schema(StructType([*AUDIT.fields, *STORED])).parquet(path))
    last = rows.groupBy("sym", "minute").agg(F.max_by("tradeId", "place").alias("lastId"))
    minutes = Window.partitionBy("sym").orderBy("minute")
    handed = last.select("sym", "minute", F.lag("lastId").over(minutes).alias("handedId"))
    joined = rows.join(handed, ["sym", "minute"], "left")
    diff: Column = F.col("tradeId") - F.when(F.col("place") == 1, F.col("handedId")).otherwise(F.col("previousId"))
    return joined.select(
        "sym", "tradeId", "fhRecvTimeUtcNs", "fhSeqNo",
        id_label(diff).alias("status"),
        F.when(diff > 1, diff - 1).otherwise(F.lit(0).cast("long")).alias("missed"),
    )
