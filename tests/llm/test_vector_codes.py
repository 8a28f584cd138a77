"""Vector codes against a full search in plain Python."""

from __future__ import annotations

import math
import random

from tabflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def full_search(rows: list[tuple], rounds: int = 4, n_parts: int = 4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = [(key, [math.floor(1024 * x) for x in vector]) for key, vector, *_ in rows
            if vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    width = len(kept[0][1]) // n_parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    first = sorted(kept, key=lambda r: (r[0] is None, r[0] or 0, r[1]))[:256]
    books = [[cut(v, p) for _, v in first] for p in range(n_parts)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def best(v, p):
        return min((square(cut(v, p), entry), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(n_parts):
            balls = {}
            for _, v in kept:
                balls.setdefault(best(v, p)[1], []).append(cut(v, p))
            for k, parts in balls.items():
                books[p][k] = [sum(column) // len(parts) for column in zip(*parts)]
    found = [(key, [best(v, p)[1] for p in range(n_parts)], sum(best(v, p)[0] for p in range(n_parts))) for key, v in kept]
    return found, books


def test_codes_equal_a_full_search(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(30)]
    rows = [(k, [round(x + rng.gauss(0, 0.1), 2) for x in rng.choice(centres)], k % 3, "old") for k in range(700)]
    rows += [rows[5], rows[300], (None, rows[8][1], None, None), (900, None, 1, None), (901, [1.0] * 15 + [None], 1, None),
             (902, [math.nan] * 16, 1, None), (903, [math.inf] * 16, 1, None), (904, [300.0] * 16, 1, None), (905, [-9000.0] * 16, 1, None)]
    floats = spark.createDataFrame(rows, SCHEMA)
    coded, books = vector_codes.encode(floats.repartition(5))
    assert coded.columns == ["vec_id", "label", "codes", "error"]
    expected, codebooks = full_search([tuple(r) for r in floats.collect()])
    order = lambda found: sorted(found, key=repr)
    assert order((r.vec_id, r.codes, r.error) for r in coded.collect()) == order(expected)
    assert books.tolist() == codebooks


def test_few_uneven_and_no_vectors(spark):
    few = spark.createDataFrame([(2, [1.0, 2.0, 3.0], None, None), (1, [1.0], None, None), (3, [], None, None)], SCHEMA)
    coded, books = vector_codes.encode(few)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0} and books.shape == (4, 3, 1)
    coded, books = vector_codes.encode(few.limit(0))
    assert coded.columns == ["vec_id", "label", "codes", "error"] and coded.count() == 0 and books.size == 0
