"""The historical store: journal rows by UTC date, each recorded row once.

A store holds one table per source below its root.  Rows are added day by day: the
days that a batch touches are written anew with the rows they already hold, so late
rows reach days already stored, and adding the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickyard.schemas import TABLES
from tickyard.sources.journal import DATE, journal_path, journal_schema, with_date

ARRIVAL = ["fhRecvTimeUtcNs", "fhSeqNo"]


def read_history(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(journal_schema(table)).parquet(journal_path(root, table))


def add_to_history(rows: DataFrame, root: str, table: str, first: bool = False) -> None:
    """Add journal rows to the store; ``first`` starts a new one.

    Rows equal in every column are one record.  Files are ranges of date, symbol and
    arrival, so a symbol's rows of a day lie together in order, and a busy symbol has
    several files instead of one large task.
    """
    spark = rows.sparkSession
    new = with_date(rows.select([f.name for f in TABLES[table].fields]))
    if not first:
        days = [r[0] for r in new.select(DATE).distinct().collect()]
        new = new.unionByName(read_history(spark, root, table).where(F.col(DATE).isin(days)))
    order = [DATE, "sym", *ARRIVAL]
    ranged = new.distinct().repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ranged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(DATE).parquet(journal_path(root, table))


def inventory(journals: dict[str, DataFrame], root: str) -> DataFrame:
    """What the store holds of each source, date and symbol, and how many repeated
    journal rows it left out."""
    out = None
    for table, rows in journals.items():
        keys = [DATE, "sym"]
        stored = read_history(rows.sparkSession, root, table).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("records"), F.min("fhRecvTimeUtcNs").alias("firstRecvNs"), F.max("fhRecvTimeUtcNs").alias("lastRecvNs")
        )
        received = with_date(rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        part = stored.join(received, keys).select(
            DATE, F.lit(table).alias("source"), "sym", "records", (F.col("_rows") - F.col("records")).alias("repeatsRemoved"), "firstRecvNs", "lastRecvNs"
        )
        out = part if out is None else out.unionAll(part)
    return out
