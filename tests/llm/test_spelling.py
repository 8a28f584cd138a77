"""Spelling groups against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from tabflow.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def all_pairs(words: list[str | None]) -> set[tuple]:
    n = {w: k for w, k in Counter(w for w in words if w and len(w) >= 5).items() if k >= 3}
    form, out = {}, set()
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(60)] + ["a" * k for k in range(4, 12)]
    long = ["xy" * 30, "z" * 39, "ab" * 20]
    words = []
    for stem in stems + long * 3:
        for _ in range(6):
            k, c = rng.randrange(len(stem)), rng.choice("abéz")
            changed = rng.choice([stem[:k] + stem[k + 1:], stem[:k] + c + stem[k:], stem[:k] + c + stem[k + 1:], stem])
            words += [changed] * rng.choice([1, 3, 4, 7, 16])
    words += [None, "", "a"] * 4 + [stem for stem in long for _ in range(40)]
    got = spelling.spelling_groups(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert len(got) == len({r.word for r in got}) and any(r.root not in (r.word, r.form) for r in got)
    assert {tuple(r) for r in got} == all_pairs(words)
    assert {len(r.word) for r in got} >= {5, 40, 41, 60, 61}


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ünter ABC-dÉf Éa9b"), (2, None), (3, "")], "doc_id int, text string")
    assert [tuple(r) for r in spelling.text_words(docs, "doc_id").collect()] == [
        (1, "Ünter"), (1, "abc"), (1, "dÉf"), (1, "Éa"), (1, "b")]
    assert spelling.spelling_groups(spelling.text_words(docs.limit(0))).count() == 0
