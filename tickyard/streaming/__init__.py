"""Structured Streaming versions of the analytics.

Streams read journals through ``tickyard.sources.journal.subscribe``.
Stateless operators are shared with batch; stateful ones keep per-key state
in the state store, use watermarks on ``time`` for late data, and write to
sinks whose commit logs survive a restart from the checkpoint.
"""
