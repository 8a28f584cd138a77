"""Short codes for vectors: each part of a vector becomes the number of its codebook's nearest entry.

Codebooks are fitted by ball k-means.  The parts assigned to an entry form a
ball around it.  The ball's radius tells which other entries can be nearest to
any of its parts; these neighbours, ordered by distance, bound rings around the
entry.  A part inside the innermost ring is in the stable core and keeps its
entry without a search, and a part in ring k is compared with the first k
neighbours only.  All arithmetic is on whole numbers, so the codes equal those
of a full search, whatever the order or the number of tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name, landed

PARTS = 4
#: Entries per codebook; the codes are two hex digits a part.
ENTRIES = 256
ROUNDS = 4
#: Components become whole multiples of 1/SCALE.
SCALE = 1024
#: Components beyond this size count as this large, so that squared distances fit a 64-bit number.
LARGEST = 65_536.0


class Ring(NamedTuple):
    """The neighbours of one entry by distance, and their squared distances."""

    neighbours: np.ndarray
    squares: np.ndarray


def whole_vectors(vectors: DataFrame, vector: str, into: str) -> DataFrame:
    """`vectors` without rows whose vector is NULL or has a NULL or non-finite component, and with whole numbers in `into`."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    held = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double")))
    return vectors.filter(usable).withColumn(into, F.transform(vector, lambda x: F.floor(held(x) * SCALE).cast("int")))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number tables."""
    largest = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    if a.shape[1] * 4 * int(largest) ** 2 < 1 << 53:  # then floating-point products are exact, and much faster
        a, b = a.astype(np.float64), b.astype(np.float64)
    products = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    return products.astype(np.int64)


def rings(entries: np.ndarray, radii: np.ndarray | None) -> list[Ring]:
    """Each entry's neighbours: the entries at most twice its ball's radius away, nearest first; all without radii.

    A part at distance r from its entry is at least as near to it as to any
    entry that lies 2r or further away.
    """
    between, out = _squared(entries, entries), []
    for k, squares in enumerate(between):
        order = np.argsort(squares, kind="stable")
        order = order[order != k]
        if radii is not None:
            order = order[squares[order] <= 4 * radii[k] ** 2]
        out.append(Ring(order, squares[order]))
    return out


def nearest(parts: np.ndarray, codes: np.ndarray, entries: np.ndarray, around: list[Ring]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower number on a tie, and its squared distance; `codes` are the entries so far."""
    own = entries[codes]
    squares = ((parts - own) ** 2).sum(axis=1)
    codes, by_ball = codes.copy(), np.argsort(codes, kind="stable")
    for ball in np.split(by_ball, np.flatnonzero(np.diff(codes[by_ball])) + 1):
        if not len(ball):
            continue
        entry = codes[ball[0]]
        ring = np.searchsorted(around[entry].squares, 4 * squares[ball], side="right")
        width = 1
        while (ring > width // 2).any():  # rings of 1, 2, 3-4, 5-8 … neighbours are searched together
            inside = ball[(ring > width // 2) & (ring <= width)]
            if len(inside):
                near = np.sort(np.append(around[entry].neighbours[:width], entry))
                found = _squared(parts[inside], entries[near])
                best = found.argmin(axis=1)
                codes[inside], squares[inside] = near[best], found[np.arange(len(inside)), best]
            width *= 2
    return codes, squares


def _assign(parts: Column, codes: Column, books: np.ndarray, radii: np.ndarray | None) -> Column:
    """Per row a struct of `codes` and `squares`, one of each per part."""
    around = [rings(book, None if radii is None else radii[k]) for k, book in enumerate(books)]
    n_parts, _, width = books.shape
    returned = pa.struct([("codes", pa.list_(pa.int32())), ("squares", pa.list_(pa.int64()))])

    @F.arrow_udf("codes array<int>, squares array<long>")
    def assigned(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, n_parts, width)
        old = codes.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_parts)
        found = [nearest(rows[:, k], old[:, k], books[k], around[k]) for k in range(n_parts)]
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * n_parts)
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.stack(values, axis=1).reshape(-1).astype(kind)))
                 for values, kind in zip(zip(*found), (np.int32, np.int64))]
        return pa.StructArray.from_arrays(lists, fields=list(returned))

    return assigned(parts, codes)


def _first_books(whole: DataFrame, vec_id: str, vector: str, n_parts: int, width: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as [part, entry, component]; NULL ids come last."""
    first = whole.orderBy(F.col(vec_id).asc_nulls_last(), vector).select(vector).limit(ENTRIES).collect()
    return np.array([row[0] for row in first], np.int64).reshape(-1, n_parts, width).swapaxes(0, 1).copy()


def _moved(assigned: DataFrame, vector: str, found: str, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks moved to the means of their parts, and a bound of each ball's radius around the moved entry."""
    n_parts, n_entries, width = books.shape
    parts = assigned.select(F.posexplode(f"{found}.codes").alias("part", "entry"), F.col(vector), F.col(f"{found}.squares").alias("squares"))
    sums = parts.groupBy("part", "entry").agg(
        F.count(F.lit(1)), F.max(F.get("squares", F.col("part"))),
        *(F.sum(F.get(vector, F.col("part") * width + k).cast("long")) for k in range(width)))
    new, radii = books.copy(), np.zeros((n_parts, n_entries), np.int64)
    for part, entry, count, square, *total in sums.collect():  # at most one row per entry
        new[part, entry] = np.array(total, np.int64) // count
        shift = int(((new[part, entry] - books[part, entry]) ** 2).sum())
        radii[part, entry] = int(np.sqrt(square)) + int(np.sqrt(shift)) + 2
    return new, radii


def encode(vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", codes: str = "codes",
           error: str = "error", rounds: int = ROUNDS, n_parts: int = PARTS) -> tuple[DataFrame, np.ndarray]:
    """The code of each part of every vector with the summed squared error, and the codebooks.

    The vectors themselves are left out; all other columns stay, but for those
    named `codes` or `error`, which are replaced.  Codebooks are an array
    [part, entry, component] and start as the parts of the 256 vectors with
    the smallest ids; with fewer vectors they are smaller.
    Rows whose vector is NULL or has a NULL or non-finite component are left
    out.  Repeated rows count as often as they occur.  Shorter vectors, and a
    length that doesn't divide into parts, are filled up with zeros.  An empty
    table gives empty codebooks.
    """
    whole, found, before = free_name(vectors, "whole", "found", "before")
    kept = [c for c in vectors.columns if c.lower() not in {vector.lower(), codes.lower(), error.lower()}]
    usable = whole_vectors(vectors, vector, whole)
    length = usable.agg(F.max(F.size(whole))).first()[0] or 0
    width = max(1, -(-length // n_parts))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(n_parts * width) - F.size(whole)))
    state = landed(usable.select(*kept, filled.alias(whole), F.array_repeat(F.lit(0), n_parts).alias(before)), "whole-vectors")
    books = _first_books(state, vec_id, whole, n_parts, width)
    out = [*kept, F.col(f"{found}.codes").alias(codes), F.aggregate(f"{found}.squares", F.lit(0).cast("long"), lambda a, x: a + x).alias(error)]
    if not books.size:
        return state.withColumn(found, F.lit(None).cast("struct<codes: array<int>, squares: array<bigint>>")).select(*out), books
    radii = None
    for step in range(rounds + 1):
        assigned = landed(state.withColumn(found, _assign(F.col(whole), F.col(before), books, radii)), "assigned-parts")
        if step < rounds:
            books, radii = _moved(assigned, whole, found, books)
            state = assigned.withColumn(before, F.col(f"{found}.codes")).drop(found)
    return assigned.select(*out), books
