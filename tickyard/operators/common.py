"""Small shared pieces of the operators: default as-of times and arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arrival order of stored trades and quotes.  Handler sequence numbers restart
# at 1 with the handler, so the receive stamp leads.
TRADE_ORDER = ("fhRecvTimeUtcNs", "fhSeqNo", "tradeId")
QUOTE_ORDER = ("fhRecvTimeUtcNs", "fhSeqNo")


def newest(df: DataFrame, column: str = "fhRecvTimeUtcNs") -> Column:
    """Largest value of ``column`` as a scalar subquery (no driver round trip)."""
    return df.select(F.max(column)).scalar()


def as_of_or_newest(df: DataFrame, as_of: int | Column | None, column: str = "fhRecvTimeUtcNs") -> Column:
    if as_of is None:
        return newest(df, column)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(int(as_of)).cast("long")


def order_struct(cols=TRADE_ORDER) -> Column:
    return F.struct(*[F.col(c) for c in cols])
