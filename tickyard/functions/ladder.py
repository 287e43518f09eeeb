"""The bounded best-k ladder update, one side of one book.

Bids rank high to low and asks low to high.  Updates apply in array order and
prices match by exact equality:

* qty 0 and the price is held: remove it; lower levels move up.
* qty 0 and the price is not held: ignore.
* qty not 0 and held: replace the quantity.
* qty not 0 and not held: insert at its rank when fewer than ``depth`` levels
  are held or it ranks above the last one (which drops out); else ignore.

A level pushed out never returns, and a freed slot is taken by the next
insert however far away it is, so the ladder is not the top ``depth`` of the
full book.  This is the per-row step of the book fold; it runs inside Spark
tasks on small Python lists.
"""

from __future__ import annotations

from collections.abc import Iterable


def apply_side(
    prices: list[float],
    qtys: list[float],
    updates: Iterable[tuple[float, float]],
    is_bid: bool,
    depth: int,
) -> None:
    """Apply level updates to one side in place."""
    for price, qty in updates:
        try:
            i = prices.index(price)
        except ValueError:
            i = -1
        if qty == 0:
            if i >= 0:
                del prices[i]
                del qtys[i]
            continue
        if i >= 0:
            qtys[i] = qty
            continue
        pos = len(prices)
        for j, held in enumerate(prices):
            if (price > held) if is_bid else (price < held):
                pos = j
                break
        if pos < depth:
            prices.insert(pos, price)
            qtys.insert(pos, qty)
            if len(prices) > depth:
                prices.pop()
                qtys.pop()
