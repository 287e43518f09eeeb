"""The ladder step against a fixed-slot model on generated update sequences."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tickyard.functions.ladder import apply_side

PRICES = st.sampled_from([float(p) for p in range(95, 106)])
UPDATES = st.lists(st.tuples(PRICES, st.sampled_from([0.0, 1.0, 2.0, 3.5])), max_size=40)


def slot_model(slots, price, qty, bid):
    """Five slots with empty ones (0.0, 0.0) at the end, updated in place."""
    filled = [s for s in slots if s != (0.0, 0.0)]
    held = [i for i, s in enumerate(filled) if s[0] == price]
    if qty == 0:
        if held:
            filled.pop(held[0])
    elif held:
        filled[held[0]] = (price, qty)
    else:
        pos = next((i for i, s in enumerate(filled) if (price > s[0] if bid else price < s[0])), len(filled))
        if pos < 5:
            filled.insert(pos, (price, qty))
    filled = filled[:5]
    return filled + [(0.0, 0.0)] * (5 - len(filled))


@settings(max_examples=300, deadline=None)
@given(st.booleans(), UPDATES)
def test_ladder_matches_slot_model(bid, updates):
    prices, qtys = [], []
    slots = [(0.0, 0.0)] * 5
    for price, qty in updates:
        apply_side(prices, qtys, [(price, qty)], bid, 5)
        slots = slot_model(slots, price, qty, bid)
        assert list(zip(prices, qtys)) == [s for s in slots if s != (0.0, 0.0)]
        assert len(prices) <= 5 and len(set(prices)) == len(prices)
        assert prices == sorted(prices, reverse=bid)


def test_deltas_do_not_pile_up_without_a_snapshot():
    import tracemalloc

    import pandas as pd

    from tickyard.operators.books import _book_fold

    def batches(rows: int):
        for n in range(0, rows, 5000):
            ids = range(n, n + 5000)
            level = [[1.0]] * 5000
            yield pd.DataFrame(
                {
                    "sym": "A", "session": 1, "offset": ids, "kind": "delta", "fhRecvTimeUtcNs": ids, "eventTimeMs": 0,
                    "firstUpdateId": ids, "finalUpdateId": ids, "lastUpdateId": None, "success": None,
                    "bids_px": level, "bids_qty": level, "asks_px": level, "asks_qty": level,
                }
            )

    def peak(rows: int) -> int:
        tracemalloc.start()
        for _ in _book_fold(5, None)(batches(rows)):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(100_000) < 1.5 * peak(10_000)
