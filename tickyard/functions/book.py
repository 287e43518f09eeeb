"""Book measures over flat five-level quote columns and nested ladders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickyard.schemas import BOOK_DEPTH


def side_depth(side: str, depth: int = BOOK_DEPTH) -> Column:
    """Sum of the quantities of one side (``bid`` or ``ask``) over the flat columns."""
    return reduce(lambda a, b: a + b, [F.col(f"{side}Qty{i}") for i in range(1, depth + 1)])


def side_notional(side: str, depth: int = BOOK_DEPTH) -> Column:
    return reduce(
        lambda a, b: a + b,
        [F.col(f"{side}Price{i}") * F.col(f"{side}Qty{i}") for i in range(1, depth + 1)],
    )


def guarded_ratio(num: Column, den: Column) -> Column:
    """num / den when den > 0, else null (never a division error under ANSI mode)."""
    return F.when(den > 0, num / den)


def imbalance(bid_depth: Column, ask_depth: Column) -> Column:
    """(bid - ask) / (bid + ask), null unless the total is positive."""
    return guarded_ratio(bid_depth - ask_depth, bid_depth + ask_depth)


def ladder_depth(levels: str | Column) -> Column:
    lv = F.col(levels) if isinstance(levels, str) else levels
    return F.aggregate(lv, F.lit(0.0), lambda acc, x: acc + x["qty"])


def ladder_notional(levels: str | Column) -> Column:
    lv = F.col(levels) if isinstance(levels, str) else levels
    return F.aggregate(lv, F.lit(0.0), lambda acc, x: acc + x["price"] * x["qty"])


def flat_level(levels: str | Column, i: int, field: str) -> Column:
    """Field of the i-th (1-based) element of a ladder, 0.0 when the level is missing."""
    lv = F.col(levels) if isinstance(levels, str) else levels
    return F.coalesce(F.try_element_at(lv, F.lit(i))[field], F.lit(0.0))


def flatten_ladders(bids: str | Column, asks: str | Column, depth: int = BOOK_DEPTH) -> list[Column]:
    """The 20 flat columns (bid prices, bid qtys, ask prices, ask qtys), zero-padded."""
    cols = []
    for side, lv in (("bid", bids), ("ask", asks)):
        cols += [flat_level(lv, i, "price").alias(f"{side}Price{i}") for i in range(1, depth + 1)]
        cols += [flat_level(lv, i, "qty").alias(f"{side}Qty{i}") for i in range(1, depth + 1)]
    return cols
