"""The command-line runner lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from tickyard.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "rebuild_books" in out and "vwap_all" in out
    assert {"vwap_all", "rebuild_books", "stream_vwap", "capture_trades"} <= set(job_names())


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere", "/nowhere"])
