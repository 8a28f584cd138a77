"""The corpus jobs over the test tables, against plain Python versions of what they return."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from tabflow.llm import mixing, queries
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def texts(sf0001) -> dict:
    docs = pd.read_parquet(f"{sf0001}/documents.parquet")
    return {k: t or "" for k, t in zip(docs["doc_id"], docs["text"])}


def test_quality_rules(spark, sf0001, texts):
    rows = queries.quality_rules(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k for i, window in enumerate(windows) if times[window] > 1 for k in range(i, i + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (row.base_failed and row.kept)


def test_benchmark_overlap(spark, sf0001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    items = pd.read_parquet(f"{sf0001}/benchmark.parquet")
    for item, text in zip(items["item_id"], items["text"]):
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    sizes = sorted({len(w) for w in windows})
    rows = queries.benchmark_overlap(spark, sf0001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for row in rows:
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if (window := tuple(own[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own))


def test_repeated_strings(spark, sf0001, texts):
    data = {k: t.encode() for k, t in texts.items()}
    times = Counter(hash(b[i:i + 400]) for b in data.values() for i in range(len(b) - 399))
    for row in queries.repeated_strings(spark, sf0001).collect():
        b = data[row.doc_id]
        gone, end, n_spans, kept = 0, 0, 0, []
        for i in range(len(b) - 399):
            if times[hash(b[i:i + 400])] > 1:
                if i > end or not n_spans:
                    n_spans += 1
                    kept.append(b[end:i])
                gone += i + 400 - max(i, end)
                end = i + 400
        digest = hashlib.sha256(b"".join(kept) + b[end:]).hexdigest()
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(b), gone, n_spans, digest)


@pytest.mark.parametrize("job, label, parts, held", [(queries.quality_scores, "quality", 5, 0), (queries.toxicity_scores, "toxic", 4, 2)])
def test_scores_of_held_out_documents(spark, job, label, parts, held):
    folder = os.path.join(tables_root(), "sf0.1")  # smaller ones have too few labels to learn from
    labels = pd.read_parquet(f"{folder}/labels.parquet").set_index("doc_id")[label].to_dict()
    rows = job(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == held) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    for value in (0, 1):
        judged = [r.predicted == value for r in rows if r.held_out and labels.get(r.doc_id) == value]
        assert sum(judged) >= 0.9 * len(judged) > 0


def plain_shares(budget: float, children: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Share a budget by weight; what full children can't use is shared again among the others."""
    shares, open_ = dict.fromkeys(children, 0.0), {k for k, (weight, _) in children.items() if weight > 0}
    while open_:
        rate = (budget - sum(shares.values())) / sum(children[k][0] for k in open_)
        full = {k for k in open_ if children[k][1] <= rate * children[k][0]}
        if not full:
            return shares | {k: rate * children[k][0] for k in open_}
        shares |= {k: children[k][1] for k in full}
        open_ -= full
    return shares


def test_budgets_equal_sharing_step_by_step(spark):
    rng, rows, expected = random.Random(6), [], {}
    for parent in range(30):
        budget = rng.uniform(0, 400)
        children = {f"{parent}/{k}": (rng.choice([0.0, 0.5, 1.0, 3.0]), float(rng.randrange(1, 200))) for k in range(rng.randint(1, 6))}
        rows += [(str(parent), path, budget, weight, capacity) for path, (weight, capacity) in children.items()]
        expected |= plain_shares(budget, children)
    got = {r.path: r.budget for r in mixing.share_budget(
        spark.createDataFrame(rows, "parent string, path string, budget double, weight double, capacity double")).collect()}
    assert got.keys() == expected.keys() and all(abs(got[path] - expected[path]) < 1e-6 for path in got)


def test_pipeline_stages_and_result(spark, sf0001, texts):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "line dedup", "near duplicates", "benchmark decontamination", "source mixture"]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*documents.columns, "copies"]
    rows = result.collect()
    ids = [r.doc_id for r in rows]
    rejected = {r.doc_id for r in queries.quality_rules(spark, sf0001).collect() if not r.kept}
    assert 0 < len(ids) == len(set(ids)) < len(texts) and not rejected & set(ids)
    assert all(1 <= r.copies <= mixing.MAX_EPOCHS and r.n_chars == len(r.text) for r in rows)
