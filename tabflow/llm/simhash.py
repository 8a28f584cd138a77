"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints that differ in a few of 64 bits are found without comparing all
pairs.  A fingerprint is cut into three segments.  The perfect Golay code of
length 23 puts every segment within 3 bits of a codeword, so two segments that
differ in 1 or 2 bits share a codeword within 4 bits of both.  Of at most 4
differing bits, either one segment has none and another at most 2, or two
segments have exactly one each.  Each case gives join keys of two segments.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import free_name, landed, row_key
from tabflow.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles whose bits are counted at a time, so a very long text needs little memory.
BLOCK = 1 << 16

#: The segments' lowest bits and widths; together they are the whole fingerprint.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101
EITHER, FIRST, SECOND = 0, 1, 2


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space are meant
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, n)].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], ">u8")
        ones += np.add.reduce(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a long.

    A bit is 1 if it is 1 in over half of the shingles' hashes, repeats
    included.  A shorter text is one shingle; NULL and blank texts have 0.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return simhash(text)


@cache
def _near_codewords() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By syndrome: the nearest codeword's difference, all differences of up to 4 bits, and the syndrome of each word's high bits."""
    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    single = [syndrome(1 << bit) for bit in range(23)]
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for bit in bits:
                s ^= single[bit]
            near[s].append(sum(1 << bit for bit in bits))
    table = np.full((2048, max(map(len, near))), -1, np.int64)
    for s, differences in enumerate(near):
        table[s, :len(differences)] = differences
    return table[:, 0], table, np.array([syndrome(high << 11) for high in range(4096)])


def _join_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """For each fingerprint its keys, each with the side that it joins from in the lowest two bits."""
    nearest, near, high_syndrome = _near_codewords()
    parts = [(fingerprints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    syndromes = [high_syndrome[part >> 11] ^ (part & 2047) for part in parts]
    one = [((part ^ nearest[s]) >> 11)[:, None] for part, s in zip(parts, syndromes)]
    several = [np.where(near[s] >= 0, (part[:, None] ^ near[s]) >> 11, -1) for part, s in zip(parts, syndromes)]
    odd = [(np.bitwise_count(part) & 1).astype(bool) for part in parts]
    columns = []
    for family, (i, j) in enumerate(permutations(range(3), 2)):  # segment i equal, j with at most 2 bits
        key = (family << 36) | (parts[i][:, None] << 12) | several[j]
        columns.append(np.where(several[j] >= 0, key << 2 | EITHER, -1))
    for family, (i, j) in enumerate(combinations(range(3), 2), start=6):  # exactly one bit in i and in j
        # One flipped bit changes a segment's parity, so the odd one gives its nearest codeword and the even one all near ones.
        def codes(k: int) -> np.ndarray:
            single = np.full_like(several[k], -1)
            single[:, :1] = one[k]
            return np.where(odd[k][:, None], single, several[k])

        left, right = codes(i)[:, :, None], codes(j)[:, None, :]
        key = (family << 36) | ((odd[i] ^ odd[j]).astype(np.int64)[:, None, None] << 24) | (left << 12) | right
        side = np.where(odd[i], FIRST, SECOND)[:, None, None]
        columns.append(np.where((left >= 0) & (right >= 0), key << 2 | side, -1).reshape(len(parts[0]), -1))
    keys = np.concatenate(columns, axis=1)
    return [row[row >= 0] for row in keys]


def _join_keys_of(fingerprints: pd.Series) -> pd.Series:
    values = fingerprints.to_numpy()
    return pd.Series([keys for at in range(0, len(values), 1000) for keys in _join_keys(values[at:at + 1000])])


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs a, b of different fingerprints that differ in at most `max_distance` bits (4 at most).

    `fingerprints` has one column, `fingerprint`, without repeats.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find differences of at most {MAX_DISTANCE} bits")
    join_keys = F.pandas_udf(_join_keys_of, "array<long>")
    keyed = (fingerprints.select("fingerprint", F.explode_outer(join_keys("fingerprint")).alias("packed"))
             .select("fingerprint", F.shiftright("packed", 2).alias("key"), F.col("packed").bitwiseAND(F.lit(3)).alias("side")))
    # Spark judges the keys' size by that of the fingerprints, some sixty times less, and would copy them to every executor.
    a, b = keyed.alias("a"), keyed.hint("merge").alias("b")
    sides = ((F.col("a.side") == EITHER) & (F.col("a.fingerprint") < F.col("b.fingerprint"))) | (
        (F.col("a.side") == FIRST) & (F.col("b.side") == SECOND))
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & sides & close)
    return pairs.select(F.least("a.fingerprint", "b.fingerprint").alias("a"),
                        F.greatest("a.fingerprint", "b.fingerprint").alias("b")).distinct()


def _rooted(first: DataFrame, max_distance: int) -> DataFrame:
    """`first`, which has one row per fingerprint, with `root`: one fingerprint of those that links reach."""
    links = landed(near_fingerprints(first.select("fingerprint"), max_distance), "near-fingerprints")
    rooted = first.join(connected_components(links).toDF("fingerprint", "root").hint("merge"), "fingerprint", "left")
    return landed(rooted.withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest id that links of near fingerprints reach.

    Equal fingerprints are one node of the graph, so thousands of copies make no pairs.
    """
    own = landed(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    first = landed(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    rooted = _rooted(first, max_distance)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "component_id")
    return own.join(landed(labels, "component-labels").hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    All columns stay.  A NULL id comes after all others, and of different texts
    with the same id the one with the smallest hash stays.  Groups are told
    apart by their texts alone, so rows with NULL or repeated ids are lost only
    to near duplicates of their own.
    """
    own = landed(docs.select(row_key(doc_id, text).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")), "fingerprints")
    by_id = F.struct(F.col("key")["id"].isNull().alias("no_id"), F.col("key").alias("key"))
    first = landed(own.groupBy("fingerprint").agg(F.min(by_id).alias("first")), "distinct-fingerprints")
    chosen = landed(_rooted(first, max_distance).groupBy("root").agg(F.min("first")["key"].alias("key")).select("key"), "chosen-documents")
    key, n = free_name(docs, "key", "n")
    kept = landed(own.join(chosen.hint("merge"), "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias(n)).withColumnRenamed("key", key), "kept-documents")
    found = docs.withColumn(key, row_key(doc_id, text)).join(kept.hint("merge"), key)
    once = found.filter(F.col(n) == 1).select(*docs.columns)
    return once.unionAll(found.filter(F.col(n) > 1).dropDuplicates([key]).select(*docs.columns))
