"""tickyard: market-data analytics on Spark.

Turns recorded exchange feeds (raw frames, trades, depth deltas, book
snapshots, published quotes and handler health reports) into typed tables,
rebuilds five-level order books, and computes trade, book, latency and
feed-quality measures as DataFrame jobs that run the same in batch and,
where it makes sense, on Structured Streaming.

Layout:
    tickyard.schemas     declared schemas of every table (never inferred)
    tickyard.tables      reading tables and the shared work folder
    tickyard.functions   Column-level building blocks (latencies, book sums,
                         exact rank percentiles, number checks)
    tickyard.sources     frame decoding, journals, replay, subscription
    tickyard.operators   analytics over trades, quotes, books and health
    tickyard.plans       end-to-end jobs composed from the operators
    tickyard.streaming   streaming versions with state and watermarks
    tickyard.jobs        one callable per job taking (spark, table_root)

Run a job from a shell with ``python -m tickyard JOB TABLE_ROOT OUTPUT``.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Serialise this package's functions by value into Python tasks, so
    executors run the book folds and pandas steps without installing it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
