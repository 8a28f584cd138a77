"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, line_dedup, mixing, pseudonyms, quality_classifier, quality_rules, simhash, suffix_dedup
from tabflow.llm.common import landed

SCHEMA = "doc_id long, text string, source string, key string, ledger int, places int"


def made_up_docs(seed: int = 1) -> list[tuple]:
    """Random words with copies, near copies, shared lines, blanks, NULLs and repeated rows, made up for the test."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared, texts = line(9), [None, "", " \n\t ", "one", "x" * 3000]
    for k in range(40):
        texts.append("\n".join([line(rng.randint(5, 60)) for _ in range(4)] + [shared] * (k % 2)))
    texts += texts[5:9] + [texts[9] + " end", texts[10] * 2, "\n".join([texts[11], texts[12]])]
    rows = [(k, t, f"site{k % 12}", None, k, None) for k, t in enumerate(texts)]
    return rows + [rows[7], (None, texts[8], None, "k", 1, 1), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, empty):
    got = quality_rules.rule_ledger(docs, into="rules").select("text", "rules.*").collect()
    assert len(got) == len(made_up_docs())
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert quality_rules.rule_ledger(empty, into="rules").count() == 0
    table = {r.rule: (r.n_failed, r.n_only_this) for r in quality_rules.ablation(
        quality_rules.rule_ledger(docs, into="rules"), "base-1", "rules").collect()}
    assert table["few_words"][0] == sum(r.n_words < 20 for r in got)


def test_insulting_texts_are_rejected(spark):
    # The abusive texts are made up for the test.
    words = lambda n: " ".join(f"word{k}" for k in range(n))
    texts = {f"you pathetic Idiot, {words(99)}": False, f"du Trottel! Arschlöcher {words(99)}": False,
             f"such a clown, what a loser {words(99)}": False, f"the clown and the other clown {words(99)}": True,
             f"he called it stupid once {words(99)}": True, f"idiotically foolish {words(99)}": True,
             f"stupid and pathetic {words(500)}": True}
    ledger = quality_rules.rule_ledger(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = ledger.select("text", quality_rules.passes(F.col("ledger"), "corpus-1").alias("before"),
                        quality_rules.passes(F.col("ledger"), "corpus-2").alias("now")).collect()
    assert all(r.before for r in got) and {r.text: r.now for r in got} == texts


def test_words_learnt_from_toxic_texts_reject(spark):
    # The insults are invented for the test; no list has them.
    plain = lambda n: " ".join(f"{chr(97 + k % 26) * 5}{chr(97 + n % 26)}" for k in range(60))
    docs = [(n, plain(n) + (" du Blorfling, ganz snarkelig!" if n < 12 else "")) for n in range(80)]
    docs += [(80, None), (None, "blorfling snarkelig"), (81, "")]
    labels = [(n, int(n < 12)) for n in range(60)] + [(80, 1), (None, 1), (81, None), (999, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    stems = quality_rules.toxic_stems(docs, labels)
    assert {"blor", "blorflin", "snar", "snarkeli"} <= set(stems) and not any(plain(0).startswith(stem) for stem in stems)
    assert quality_rules.toxic_stems(docs, labels.filter("toxic = 0")) == []

    texts = {f"BLORFLINGE, snarkelige {plain(1)}": True, f"blorfling blorfling {plain(1)}": False,
             f"ablorfling asnarkelig {plain(1)}": False, f"blo snarkelig {plain(1)}": False,
             f"blorfling snarkelig {plain(1)} {' '.join(f'{chr(97 + k % 26)}{k}' for k in range(200))}": False}
    ledger = quality_rules.rule_ledger(spark.createDataFrame([(t,) for t in texts], "text string"), toxic=stems)
    got = {r.text: r.failed for r in ledger.select("text", "ledger.failed").collect()}
    bit = quality_rules.policy_mask("corpus-3") - quality_rules.policy_mask("corpus-2")
    assert {text: bool(failed & bit) for text, failed in got.items()} == texts


def check_repeated_strings(docs, rows, length):
    """Compare with a count of all strings of `length` bytes."""
    got = Counter((r.doc_id, bytes(r.kept), r.n_spans) for r in suffix_dedup.remove_repeats(docs, length=length).collect())
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    times = Counter(b[i:i + length] for _, b in data for i in range(len(b) - length + 1))
    expected = Counter()
    for doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        expected[doc_id, bytes(x for x, g in zip(b, gone) if not g), len(re.findall(b"\1+", bytes(gone)))] += 1
    assert got == expected


def test_repeated_strings(docs, empty):
    check_repeated_strings(docs, made_up_docs(), 120)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_repeated_strings_around_a_very_common_passage(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED", 3)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, before, after = noise(230), [noise(90) for _ in range(6)], [noise(90) for _ in range(6)]
    texts = [noise(rng.randrange(50)) + rng.choice(before)[rng.randrange(80):] + passage[rng.randrange(40):rng.randrange(200, 231)]
             + rng.choice(after)[:rng.randrange(90)] + noise(rng.randrange(50)) for _ in range(90)]
    rows = list(enumerate(texts + texts[:5]))
    check_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), rows, 160)


def test_near_duplicate_groups(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = [r.fingerprint & (2 ** 64 - 1) for r in rows]
    parent = list(range(len(rows)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                parent[root(i)] = root(j)
    ids = defaultdict(list)
    for k, r in enumerate(rows):
        ids[root(k)].append(r.doc_id)
    for k, r in enumerate(rows):
        assert r.component_id == min((i for i in ids[root(k)] if i is not None), default=None)
    kept = [r.doc_id for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept) == sorted({r.component_id for r in rows})
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_one_document_stays_of_each_group_whatever_the_ids(spark):
    texts = ["the river runs past the old stone mill", "seven clouds drift over a quiet green valley",
             "bread and salt were on the long table", "a lamp burned in the window all night"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[3])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3])])
    alone = spark.createDataFrame([(None, texts[0]), (1, texts[1]), (None, texts[1])], "doc_id long, text string")
    assert Counter(map(tuple, simhash.drop_near_duplicates(alone).collect())) == Counter([(None, texts[0]), (1, texts[1])])


def test_all_fingerprints_within_four_bits_are_found(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(60)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), n)) for c in centres for n in (0, 1, 2, 3, 4, 4, 4, 5)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    got = {(r.a, r.b) for r in simhash.near_fingerprints(
        spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")).collect()}
    assert got == {(min(signed(a), signed(b)), max(signed(a), signed(b))) for a in values for b in values
                   if a != b and (a ^ b).bit_count() <= 4}


def test_keys_of_fingerprints_are_never_gathered_to_be_sent_out(spark):
    few = landed(spark.range(100).select(F.xxhash64("id").alias("fingerprint")), "few-fingerprints")
    plan = simhash.near_fingerprints(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_contamination(spark, docs, empty):
    texts = [r[1] for r in made_up_docs()]
    items = [("i1", " ".join(texts[6].split()[3:30]).upper()), ("i2", "one"), ("i3", None), ("i4", "!!"), ("i1", texts[8])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item)
    expected = Counter()
    for row in made_up_docs():
        words, hit, found = split(row[1]), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i:i + n])]
        expected[row[0], len(words), len(hit), tuple(sorted(found))] += 1
    got = decontaminate.contamination(docs, bench).collect()
    assert Counter((r.key.id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == expected
    bad = sum(r.contaminated for r in got)
    assert bad and decontaminate.drop_contaminated(docs, bench).count() == len(made_up_docs()) - bad
    assert decontaminate.drop_contaminated(empty, bench).count() == 0
    near = decontaminate.proximity_matches(decontaminate.build_index(docs, bench)).collect()
    assert {(6, "i1"), (3, "i2")} <= {(r.key.id, r.item) for r in near}
    by_key = defaultdict(set)
    for r in near:
        by_key[r.key].add(r.item)
    both = decontaminate.contamination(docs, bench, near=True).collect()
    assert all(r.near_items == sorted(by_key[r.key]) for r in both)
    assert Counter((r.key, r.n_hit) for r in both) == Counter((r.key, r.n_hit) for r in got)


def test_widespread_lines(docs, empty):
    got = line_dedup.remove_widespread_lines(docs, min_sites=5).collect()
    strip = lambda line: line.strip(" \t\n\x0b\f\r")
    sites, texts = defaultdict(set), defaultdict(set)
    for row in made_up_docs():
        for line in (row[1] or "").split("\n"):
            sites[strip(line)].add(row[2])
            texts[strip(line)].add(row[1])
    expected = Counter()
    for row in made_up_docs():
        lines = [] if row[1] is None else row[1].split("\n")
        kept = [x for x in lines if not strip(x) or min(len(sites[strip(x)]), len(texts[strip(x)])) < 5]
        expected[row[0], "\n".join(kept) if any(map(strip, kept)) else row[1]] += 1
    assert Counter((r.doc_id, r.text) for r in got) == expected
    assert line_dedup.remove_widespread_lines(empty).count() == 0


def test_short_pages_lose_boilerplate_and_copied_pages_stay(spark):
    notice, article = "all rights reserved by the owners of this site", "first line\nsecond line\nthird line"
    pages = [(k, f"page {k}\n{notice}", f"site{k}") for k in range(12)]
    copies = [(20 + k, article, f"site{k}") for k in range(12)] + [(40, article + " edited", "site1"), (41, notice, "site2")]
    df = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n) for r in line_dedup.remove_widespread_lines(df, n_removed="n").collect()}
    assert got == {k: (f"page {k}", 1) for k in range(12)} | {k: (text, 0) for k, text, _ in copies}


def test_budgets_flow_to_siblings_first(spark, docs, empty):
    leaves = spark.createDataFrame([("a/x", ["a", "x"], 10), ("a/y", ["a", "y"], 1000), ("b/z", ["b", "z"], 1000)],
                                   "path string, names array<string>, tokens long")
    budgets = {r.path: r.budget for r in mixing.leaf_budgets(leaves, 2, {"a": 3.0}, 800, max_epochs=2).collect()}
    assert budgets == pytest.approx({"a/x": 20, "a/y": 580, "b/z": 200})
    mixed = mixing.mix(docs, [F.col("source")], {}, budget_share=0.5).collect()
    total = sum(len((r[1] or "").split()) for r in made_up_docs())
    assert 0 < sum(len(r.text.split()) * r.copies for r in mixed) <= 0.5 * total
    assert mixing.mix(empty, [F.col("source")], {}).count() == 0


@pytest.mark.parametrize("budget_share", [0.3, 1.0, 3.7, 9.0])
def test_mixture_equals_filling_each_source_document_by_document(spark, budget_share):
    rng = random.Random(3)
    rows = [(k, " ".join(["w"] * rng.randint(1, 40)), f"s{min(k % 7, 3)}") for k in range(150)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {"s0": 5.0, "s1": 0.2}
    tokens = Counter()
    for _, text, source in rows:
        tokens[source] += len(text.split())
    leaves = spark.createDataFrame([(s, [s], n) for s, n in tokens.items()], "path string, names array<string>, tokens long")
    budgets = {r.path: r.budget for r in mixing.leaf_budgets(leaves, 1, weights, budget_share * sum(tokens.values())).collect()}
    expected = {}
    for source, budget in budgets.items():
        full = min(mixing.MAX_EPOCHS, int(budget / tokens[source] + 1e-9))
        order = (df.filter(F.col("source") == source)
                 .withColumn("place", mixing._order(F.xxhash64(mixing.row_key("doc_id", "text")), F.lit(full), mixing.SEED)).orderBy("place").collect())
        left, fits = budget - full * tokens[source], full < mixing.MAX_EPOCHS
        for r in order:
            left -= len(r.text.split())
            fits = fits and left >= 0
            expected[r.doc_id] = full + fits
    got = {r.doc_id: r.copies for r in mixing.mix(df, [F.col("source")], weights, budget_share=budget_share).collect()}
    assert got == {d: n for d, n in expected.items() if n}
    assert max(got.values()) <= mixing.MAX_EPOCHS


def test_long_names_get_pseudonyms_fast(spark):
    # The addresses are made up for the test.
    texts = ["x" * 10_000 + "@example.org", "Ab9" * 50 + "@example.org", "Ab9" * 50 + "c@example.org", "w" * 200_000 + " a@ b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    new = pseudonyms.pseudonymize(df, b"k" * 32)
    rows = [r.text for r in new.collect()]
    assert all(a != b and len(a) == len(b) and b.endswith("@example.org") for a, b in zip(texts[:3], rows)) and rows[3] == texts[3]
    assert [r.text for r in pseudonyms.pseudonymize(new, b"k" * 32, back=True).collect()] == texts


def test_pseudonyms_keep_format_link_values_and_turn_back(spark, docs):
    # The numbers, address and token are made up for the test.
    texts = ["card 4111 1111 1111 1111, again 4111111111111111", "call +1 (743) 555-3824 from 10.20.30.40.", "on 2024-02-29 or 31/12/1999",
             "mail ann.b7@example.com key " + "0f" * 20, "order 1234567890123456, 999.1.1.1, 2023-02-30", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    new = pseudonyms.pseudonymize(df, b"k" * 32, n_values="n")
    rows = new.collect()
    assert [r.n for r in rows] == [2, 2, 2, 2, 0, 0, 0] and rows[4].text == texts[4]
    shape = lambda t: re.sub("[a-z0-9]", "0", t or "")
    assert all(shape(r.text) == shape(t) for r, t in zip(rows[:1], texts))
    first, second = re.findall(r"\d[\d ]+\d", rows[0].text)
    assert first.replace(" ", "") == second != "4111111111111111"
    assert [r.text for r in pseudonyms.pseudonymize(new.select("text"), b"k" * 32, back=True).collect()] == texts


def test_quality_scores_tell_shouting_from_prose(spark, docs):
    rng = random.Random(2)
    prose = [(" ".join(rng.choices(["tree", "river", "stone", "cloud", "a", "of"], k=rng.randint(30, 90))), 1) for _ in range(60)]
    rows = prose + [(t.upper().replace(" ", "!! "), 0) for t, _ in prose]
    df = quality_classifier.document_statistics(spark.createDataFrame(rows, "text string, good int"))
    model = quality_classifier.fit(df.sample(0.5, seed=1), "good")
    scored = df.select("good", quality_classifier.score(model).alias("s")).collect()
    assert sum((r.s > 0.5) == r.good for r in scored) > 0.95 * len(scored)
    blank = quality_classifier.document_statistics(docs).select(quality_classifier.score(model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in blank)
    assert quality_classifier.fit(df.filter("good = 1"), "good").classes == ()
