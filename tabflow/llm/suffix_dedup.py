"""Removal of long byte strings that occur more than once in a corpus.

A string of `length` bytes is a window.  Sorting the suffixes of a whole corpus
would be out of proportion, so windows are first narrowed down.  Each window
has an anchor, the place in it where a short string's hash is smallest.  Equal
windows have equal anchors, and neighbouring windows mostly share one.  Only
where anchors agree but their surroundings differ are suffixes sorted: their
order puts equal windows side by side.  An anchor with very many different
surroundings is first split by what its windows have in common, until each part
is small enough for one task to sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name, landed, row_key, sent_if_small
from tabflow.llm.suffix_sort import Hashes, U, scrambled, suffix_order

#: Bytes in a repeated string.
LENGTH = 400
#: Bytes hashed at an anchor.
ANCHOR_BYTES = 100
#: Windows of one text that are looked at together.
BLOCK = 1 << 19
#: Anchors with more different surroundings than this are split before their suffixes are sorted.
CROWDED = 32
#: Each split deals a range of windows into this many narrower ones.
SPLIT = 4
#: Bytes of text whose suffixes are sorted together, about.
SORTED_BYTES = 1 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of `width` values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(U).max, U)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def _anchors(data: bytes, length: int, anchor_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per anchor: its hash, a digest of all its windows together in two halves, its place, and the first and last window's start."""
    low_bits = U((1 << 20) - 1)
    for shift in range(0, len(data) - length + 1, BLOCK):
        block = data[shift:shift + BLOCK + length - 1]
        hashes = Hashes(block)
        places = np.arange(len(hashes.data) - anchor_bytes + 1)
        at_place = scrambled(hashes.of(places, anchor_bytes))
        # The place in the low bits makes the leftmost of equal strings the anchor.
        anchor = (_least((at_place & ~low_bits) | places.astype(U), length - anchor_bytes + 1) & low_bits).astype(np.int64)
        turns = np.flatnonzero(np.diff(anchor)) + 1
        first, last = np.concatenate(([0], turns)), np.append(turns, len(anchor)) - 1
        anchor = anchor[first]
        digests = b"".join([blake2b(block[i:j], digest_size=16).digest() for i, j in zip(first.tolist(), (last + length).tolist())])
        digest = np.frombuffer(digests, U).reshape(-1, 2)
        around = digest[:, 0] ^ scrambled((anchor - first).astype(U))
        yield at_place[anchor].view(np.int64), around.view(np.int64), digest[:, 1].view(np.int64), anchor + shift, first + shift, last + shift


def find_anchors(docs: DataFrame, length: int, anchor_bytes: int = ANCHOR_BYTES) -> DataFrame:
    """The anchors of `docs` (key, text): key, anchor, around, proof, place, first, last."""
    key_type = docs.schema["key"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [], []
            for k, text in enumerate(batch.column("text")):
                for part in _anchors((text.as_py() or "").encode(), length, anchor_bytes):
                    found.append(part)
                    owners.append(np.full(len(part[0]), k))
            if found:
                columns = [np.concatenate(column) for column in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(np.concatenate(owners))), *map(pa.array, columns)],
                    ["key", "anchor", "around", "proof", "place", "first", "last"])

    return docs.select("key", "text").mapInArrow(rows, f"key {key_type}, anchor long, around long, proof long, place long, first long, last long")


def _repeated_windows(spans: pd.DataFrame, length: int) -> np.ndarray:
    """For spans (anchor, place, first, last, data): which of all their windows, in order, equal another one."""
    hashes = Hashes(b"".join(spans["data"]))
    n = (spans["last"] - spans["first"] + 1).to_numpy()
    size = n + length - 1
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    starts = np.repeat(np.cumsum(size) - size, n) + within
    # Equal windows have equal anchors at equal distances, so only those are sorted together.
    distance = np.repeat((spans["place"] - spans["first"]).to_numpy(), n) - within
    group = np.repeat(pd.factorize(spans["anchor"])[0], n)
    segment = group * (length + 1) + distance
    _, kind, count = np.unique(segment, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[kind] > 1)
    order = shared[suffix_order(hashes, starts[shared], segment[shared], length)]
    pairs = np.flatnonzero(segment[order[1:]] == segment[order[:-1]])
    pairs = pairs[hashes.equal(starts[order[pairs]], starts[order[pairs + 1]], length)]
    repeated = np.zeros(len(starts), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    return repeated


def _sorted_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of whole anchor groups, which arrive one after the other; return the repeated places."""
    held: list[pa.RecordBatch] = []

    def places(table: pa.Table) -> Iterator[pa.RecordBatch]:
        spans = table.drop_columns(["key"]).to_pandas()
        repeated = _repeated_windows(spans, length)
        n = (spans["last"] - spans["first"] + 1).to_numpy()
        edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
        owner = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(spans["first"].to_numpy(), n)
        # A run of repeated windows ends where a span ends.
        turn = np.concatenate(([True], owner[1:] != owner[:-1]))
        begin = np.flatnonzero(repeated & (turn | (edge[:-1] == 1)))
        end = np.flatnonzero(repeated & (np.append(turn[1:], True) | (edge[1:] == -1)))
        yield from pa.table({"key": table["key"].take(pa.array(owner[begin])), "start": within[begin],
                             "end": within[end] + length}).to_batches()

    def whole_groups(table: pa.Table) -> Iterator[pa.RecordBatch]:
        """Sort about SORTED_BYTES at a time, cutting only between groups."""
        anchors, n = table["anchor"].to_numpy(), (table["last"].to_numpy() - table["first"].to_numpy()) + length
        heads = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        block = (np.cumsum(n) - n)[heads] // SORTED_BYTES
        cuts = [0, *heads[1:][block[1:] != block[:-1]].tolist(), len(anchors)]
        for from_, to in zip(cuts, cuts[1:]):
            yield from places(table.slice(from_, to - from_))

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        whole = int(np.flatnonzero(anchors == anchors[-1])[0])  # the last group may go on in the next batch
        if whole:
            yield from whole_groups(table.slice(0, whole))
            held = table.slice(whole).to_batches()
    if held:
        yield from whole_groups(pa.Table.from_batches(held))


def _finer(spans: DataFrame, width: int, length: int) -> DataFrame:
    """Split spans by their windows' distance from the anchor, in cells of `width`, and groups by what a cell's windows share.

    Equal windows have equal distances, and all windows of a cell cover one
    stretch around the anchor, so equal ones stay in one group.
    """
    least, most = F.col("place") - F.col("last"), F.col("place") - F.col("first")
    cell = lambda distance: F.floor(distance / F.lit(width))
    near, far = F.greatest(least, F.col("cell") * width), F.least(most, F.col("cell") * width + (width - 1))
    cut = lambda start, size: F.substring(F.col("data"), (start - F.col("first") + 1).cast("int"), F.lit(size) if isinstance(size, int) else size.cast("int"))
    shared = cut(F.col("place") - F.col("cell") * width, length - width + 1)
    return (spans.select("*", F.explode_outer(F.sequence(cell(least), cell(most))).alias("cell"))
            .select("key", F.xxhash64("anchor", "cell", shared).alias("anchor"), "place", (F.col("place") - far).alias("first"),
                    (F.col("place") - near).alias("last"), cut(F.col("place") - far, far - near + length).alias("data")))


def _one_of_each(spans: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """One of all spans with equal windows, without groups of one, and the places of those that have an equal."""
    kind = [F.col("anchor"), (F.col("place") - F.col("first")).alias("distance"), F.md5("data").alias("digest")]
    kinds = landed(spans.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place", "first", "last", "data")).alias("one")), "split-kinds")
    several = kinds.filter(F.col("n") > 1).select("anchor", "distance", "digest")
    copies = spans.select("*", *kind[1:]).join(sent_if_small(several), ["anchor", "distance", "digest"], "left_semi")
    return kinds.select("one.key", "anchor", "one.place", "one.first", "one.last", "one.data"), _places(copies, length)


def _places(spans: DataFrame, length: int) -> DataFrame:
    return spans.select("key", F.col("first").alias("start"), (F.col("last") + F.lit(length)).alias("end"))


def repeated_places(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Places (key, start, end) of `docs` (key, text) whose every byte lies in a string that occurs again."""
    anchors = landed(find_anchors(docs, length), "anchors")
    differs = lambda name: F.min(name) != F.max(name)
    groups = landed(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (differs("around") | differs("proof")).alias("mixed"))
                    .filter(F.col("n") > 1).select("anchor", "mixed"), "anchor-groups")
    shared = landed(anchors.join(groups, "anchor"), "shared-anchors")
    found = [_places(shared.filter(~F.col("mixed")), length)]

    # One member stands for all with equal surroundings; where there are several, all of their windows are repeated.
    mixed, kind = shared.filter("mixed"), ["anchor", "around", "proof"]
    kinds = landed(mixed.groupBy(*kind).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "place", "first", "last")).alias("one")), "surroundings")
    several = kinds.filter(F.col("n") > 1).select(*kind)
    found.append(_places(mixed.join(sent_if_small(several), kind, "left_semi"), length))

    wanted = landed(kinds.select("anchor", "one.*").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "place", "first", "last")).alias("places")), "wanted-spans")
    data = F.col("text").cast("binary")
    spans = landed(
        docs.join(wanted.hint("merge"), "key").select("key", F.explode_outer(F.transform("places", lambda p: F.struct(
            p["anchor"].alias("anchor"), p["place"].alias("place"), p["first"].alias("first"), p["last"].alias("last"),
            F.substring(data, (p["first"] + 1).cast("int"), (p["last"] - p["first"] + length).cast("int")).alias("data")))).alias("span"))
        .select("key", "span.*"), "spans")
    key_type = spans.schema["key"].dataType.simpleString()
    width = length
    while True:
        sizes = landed(spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select("anchor"), "crowded-anchors")
        crowds = sent_if_small(sizes)
        found.append(spans.join(crowds, "anchor", "left_anti").select("key", "anchor", "place", "first", "last", "data")
                     .repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(lambda batches: _sorted_spans(batches, length), f"key {key_type}, start long, end long"))
        if width == 1 or sizes.isEmpty():  # a cell of one window leaves no different windows in a group
            return reduce(DataFrame.unionAll, found)
        width = -(-width // SPLIT)
        finer = landed(_finer(spans.join(crowds, "anchor", "left_semi"), width, length), "split-spans")
        spans, copies = _one_of_each(finer, length)
        found.append(copies)


def _without(data: bytes, places: list[tuple[int, int]]) -> tuple[bytes, int]:
    """`data` without the places, which are sorted by start, and the number of separate stretches taken out."""
    kept, at, n = [], 0, 0
    for start, end in places:
        if start > at or not n:
            kept.append(data[at:start])
            n += 1
        at = max(at, end)
    return b"".join((*kept, data[at:])), n


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   kept: str = "kept", n_spans: str = "n_spans") -> DataFrame:
    """`docs` with two new columns: `kept`, the text's UTF-8 bytes without repeated strings, and the number of stretches removed.

    Every byte inside a string of `length` bytes that also starts elsewhere, in
    any document, goes; all occurrences go, judged on the input.  A NULL text
    is an empty one, and repeated rows are copies of each other.  `kept` is
    binary, since a string may begin inside a character.
    """
    # Repeated rows count as documents of their own, though they share a key.
    rows = docs.select(row_key(doc_id, text).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key, spans, cut = free_name(docs, "key", "spans", "cut")
    places = landed(repeated_places(rows, length).groupBy("key")
                    .agg(F.sort_array(F.collect_set(F.struct("start", "end")))).toDF(key, spans), "repeated-places")

    def without(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without((t or "").encode(), [] if p is None else [(x["start"], x["end"]) for x in p])
                             for t, p in zip(texts, places)], columns=["kept", "n"])

    done = docs.withColumn(key, row_key(doc_id, text)).join(places.hint("merge"), key, "left").withColumn(
        cut, F.pandas_udf(without, "kept binary, n long")(text, spans))
    return done.select(*docs.columns, F.col(cut)["kept"].alias(kept), F.col(cut)["n"].alias(n_spans))
