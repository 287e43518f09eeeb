"""The jobs over a table root, and the chain from raw documents to packed sequences."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from tickyard.llm import jobs

#: A passage that several documents share.
SHARED = prose(500, 90)
ITEM = prose(600, 30).replace("\n", " ")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Small tables: good prose, junk, copies, a shared passage, a benchmark item, odd rows.
    The credentials are made up for the test."""
    good = [(n, prose(1000 + n, 150 + n)) for n in range(60)]
    junk = [(100 + n, "!!!! #### 0 0 0 $$ " * (20 + n)) for n in range(60)]
    odd = [(200, None), (201, ""), (202, good[3][1]), (203, good[3][1]), (204, good[4][1] + "\n" + ITEM + "\n" + prose(700, 60))]
    odd += [(205, prose(701, 80) + "\n" + SHARED + "\n" + prose(702, 80)), (206, prose(703, 80) + "\n" + SHARED + "\n" + prose(704, 80))]
    odd += [(207, "password=abcdefgh1 AKIA123456789012 " + "0f" * 20)]
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in good + junk + odd], "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good] + [(i, 0, 0) for i, _ in junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_fingerprints_are_hex_digits(spark, root, texts):
    rows = {r.doc_id: r for r in jobs.near_duplicate_groups(spark, root).collect()}
    assert rows.keys() == texts.keys()
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows.values())
    assert rows[201].fingerprint == rows[200].fingerprint == "0" * 16
    assert [rows[i].component_id for i in (3, 202, 203)] == [3, 3, 3]


def test_secret_digests(spark, root, texts):
    rows = {r.doc_id: r for r in jobs.secret_scan(spark, root).collect()}
    listed = "assign:0:18,access:19:35,hex:36:76"
    assert (rows[207].n_assign, rows[207].n_access, rows[207].n_hex, rows[207].spans) == (1, 1, 1, listed)
    assert rows[207].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    assert all(r.base_sha256 == hashlib.sha256(b"").hexdigest() for i, r in rows.items() if i != 207)


def test_removed_bytes(spark, root, texts):
    rows = {r.doc_id: r for r in jobs.repeated_bytes(spark, root).collect()}
    size = len(texts[3].encode())
    assert (rows[3].n_bytes, rows[3].n_removed) == (size, 0)
    assert (rows[202].n_bytes, rows[202].n_removed, rows[202].n_spans) == (size, size, 1)
    assert rows[202].kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_of_held_out_documents(spark, root, texts):
    rows = {r.doc_id: r for r in jobs.text_quality(spark, root).collect()}
    assert rows.keys() == texts.keys()
    assert {i for i, r in rows.items() if r.held_out} == {i for i in texts if zlib.crc32(str(i).encode()) % 4 == 2}
    judged = [(r.predicted, int(i < 60)) for i, r in rows.items() if r.held_out and i < 200]
    assert judged and all(a == b for a, b in judged)


def test_shard_columns(spark, root, texts):
    rows = jobs.document_shards(spark, root).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()
    }
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(jobs.SHARDS)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_decides_as_planted(spark, root, texts):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        rows = out.collect()
        kept[name] = {r.doc_id: r.text for r in rows}
        docs = spark.createDataFrame(rows, docs.schema)
    assert not kept["quality"].keys() & set(range(100, 160)) and kept["quality"].keys() >= set(range(60))
    assert kept["line_dedup"].keys() == kept["quality"].keys()
    assert SHARED in kept["line_dedup"][205] and len(kept["line_dedup"][206]) < len(texts[206]) - len(SHARED) // 2
    assert all(kept["line_dedup"][n] == texts[n] for n in range(60))
    assert 204 in kept["near_dedup"] and 204 not in kept["decontamination"]
    assert kept["decontamination"].keys() >= set(range(60))
    pieces = corpus_pipeline.run(spark, root).collect()
    assert {p.doc_id for p in pieces} == kept["decontamination"].keys()
    whole = {p.doc_id: p.doc_tokens for p in pieces}
    assert sum(p.length for p in pieces) == sum(whole.values())
