"""Benchmark decontamination with a distributed positional inverted index.

The index holds a posting (document, position) for every corpus word that also
occurs in a benchmark.  A phrase is found from its two rarest words: their
posting lists, each shifted by the word's place in the phrase, are intersected,
and the few places left are compared word by word with the text.  All of it is
built-in Spark expressions and joins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.common import free_name, landed, row_key, sent_if_small

#: Consecutive item words that count as a copy.
WINDOW_WORDS = 13
#: A document is contaminated when at least this share of its words is copied.
CONTAMINATED_SHARE = 0.05
#: Largest benchmark vocabulary, in bytes of text, that every executor gets a copy of; larger ones are joined by shuffle.
BROADCAST_VOCABULARY_BYTES = 32 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The term of the posting behind each document's last word; no word contains a space.
END = " "


def phrase_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for NULL."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lower, _NO_WORD), "")


class Index(NamedTuple):
    """Items with their words, and postings (key, term, at) of the corpus for these words."""

    items: DataFrame
    postings: DataFrame


def build_index(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                item_id: str = "item_id", item_text: str = "text") -> Index:
    """Index the words of `docs` that occur in `items`, and each document's length.

    Every document also gets one posting of the term END, whose position is its
    number of words, so documents without any benchmark word are in the index.
    Repeated rows give repeated postings.
    """
    phrases = landed(
        items.select(F.col(item_id).cast("string").alias("item"), phrase_words(F.col(item_text)).alias("phrase"))
        .filter(F.size("phrase") > 0).distinct(), "benchmark-phrases")
    words = phrases.select(F.explode("phrase").alias("word")).distinct()
    end = docs.sparkSession.createDataFrame([(END,)], "word string")
    vocabulary = landed(words.unionAll(end).select("word", F.xxhash64("word").alias("term")), "benchmark-vocabulary")
    size = vocabulary.agg(F.sum(F.octet_length("word") + 16)).first()[0]
    if size <= BROADCAST_VOCABULARY_BYTES:
        vocabulary = F.broadcast(vocabulary)
    tokens = (docs.select(row_key(doc_id, text).alias("key"), phrase_words(F.col(text)).alias("words"))
              # The outer form, though no list is empty: the other one splits every text a second time to look for empty lists.
              .select("key", F.posexplode_outer(F.concat("words", F.array(F.lit(END)))).alias("at", "word")))
    return Index(phrases, landed(tokens.join(vocabulary, "word").select("key", "term", "at"), "benchmark-postings"))


def _rarest_pairs(index: Index) -> DataFrame:
    """For each window of each phrase, its two rarest terms and their places; the second is NULL in one-word windows."""
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = index.items.select("item", "phrase", F.posexplode("phrase").alias("at", "word"))
    known = (placed.withColumn("term", F.xxhash64("word")).join(counts, "term", "left")
             .groupBy("item", "phrase")
             .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - (WINDOW_WORDS - 1), F.lit(1)))
    by_count = lambda start: F.sort_array(F.transform(
        F.slice("terms", start, WINDOW_WORDS), lambda t: F.struct(t["n"], t["at"], t["term"])))
    pairs = F.array_distinct(F.transform(starts, lambda start: F.slice(by_count(start), 1, 2)))
    return (known.select("item", "phrase", F.explode(pairs).alias("pair"))
            .select("item", "phrase", F.col("pair")[0]["term"].alias("term"), F.col("pair")[0]["at"].alias("place"),
                    F.get("pair", F.lit(1))["term"].alias("second_term"), F.get("pair", F.lit(1))["at"].alias("second_place")))


def _candidates(index: Index) -> DataFrame:
    """Places (key, phrase, offset) where a window's two rarest terms stand at the right distance."""
    pairs = landed(_rarest_pairs(index), "benchmark-rarest")
    wanted = pairs.select("term").unionAll(pairs.select(F.col("second_term").alias("term"))).distinct()
    rare = landed(index.postings.join(wanted, "term", "left_semi"), "benchmark-rare-postings")
    first = rare.join(pairs, "term").select(
        "key", "item", "phrase", (F.col("at") - F.col("place")).alias("offset"),
        F.col("second_term").alias("term"), (F.col("at") - F.col("place") + F.col("second_place")).alias("at"))
    alone = first.filter(F.col("term").isNull())
    both = first.filter(F.col("term").isNotNull()).join(rare, ["key", "term", "at"], "left_semi")
    return both.unionByName(alone).select("key", "item", "phrase", "offset").distinct()


def phrase_matches(docs: DataFrame, index: Index, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Exact copies of benchmark phrases: one row per document that has some.

    Returns `key`, `items` (sorted ids of the items copied from) and `n_hit`,
    the number of document words inside any copied window.
    """
    found = landed(_candidates(index).groupBy("key").agg(
        F.collect_set(F.struct("item", "phrase", "offset")).alias("places")), "benchmark-candidates")
    rows = (docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
            .join(sent_if_small(found), "key").withColumn("words", phrase_words(F.col("text"))))

    def copies(place: Column) -> Column:
        width = F.least(F.size(place["phrase"]), F.lit(WINDOW_WORDS))
        first = F.greatest(F.lit(0), -place["offset"])
        last = F.least(F.size(place["phrase"]), F.size("words") - place["offset"]) - width
        same = F.filter(F.when(first <= last, F.sequence(first, last)), lambda s: F.slice(
            "words", s + place["offset"] + 1, width) == F.slice(place["phrase"], s + 1, width))
        return F.transform(F.coalesce(same, F.array().cast("array<int>")), lambda s: F.struct(
            (s + place["offset"]).alias("start"), width.alias("width"), place["item"].alias("item")))

    none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    covered = F.aggregate(F.sort_array("spans"), none, lambda seen, c: F.struct(
        (seen["words"] + F.greatest(F.lit(0), c["start"] + c["width"] - F.greatest(c["start"], seen["end"]))).alias("words"),
        F.greatest(seen["end"], c["start"] + c["width"]).alias("end")))["words"]
    return (rows.select("key", F.explode_outer(F.flatten(F.transform("places", copies))).alias("copy"))
            .filter(F.col("copy").isNotNull()).groupBy("key")
            .agg(F.sort_array(F.collect_set("copy.item")).alias("items"),
                 F.collect_set(F.struct("copy.start", "copy.width")).alias("spans"))
            .select("key", "items", covered.cast("long").alias("n_hit")))


def proximity_matches(index: Index, *, n_terms: int = 4, within: int = 30) -> DataFrame:
    """Documents where an item's `n_terms` rarest words stand within `within` words, in any order.

    Finds reworded copies that exact phrases miss.  Only words that the corpus
    has count; items with fewer distinct words need all of them.  Returns `key`, `item` and `at`, the first such place.
    """
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    phrase = F.xxhash64("phrase").alias("phrase")  # an item may have several texts
    terms = (index.items.select("item", phrase, F.explode(F.array_distinct("phrase")).alias("word"),
                                F.least(F.lit(n_terms), F.size(F.array_distinct("phrase"))).alias("needed"))
             .withColumn("term", F.xxhash64("word")))
    rank = F.row_number().over(Window.partitionBy("item", "phrase").orderBy("n", "term"))
    rarest = terms.join(counts, "term").withColumn("rank", rank).filter(F.col("rank") <= n_terms)
    near_terms = landed(rarest.select("item", "phrase", "term", "needed"), "benchmark-near-terms")
    ahead = Window.partitionBy("key", "item", "phrase").orderBy("at").rangeBetween(0, within - 1)
    return (index.postings.join(sent_if_small(near_terms), "term")
            .withColumn("near", F.size(F.collect_set("term").over(ahead)))
            .filter(F.col("near") == F.col("needed")).groupBy("key", "item").agg(F.min("at").alias("at")))


def contamination(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                  near: bool = False) -> DataFrame:
    """One row per document: `key`, `n_words`, `n_hit`, `items` and `contaminated`.

    With `near` also `near_items`, the sorted ids of `proximity_matches`; they
    don't decide whether a document is contaminated.  A NULL text has no words
    and is clean; repeated rows are judged alike.
    """
    index = build_index(docs, items, doc_id=doc_id, text=text)
    lengths = index.postings.filter(F.col("term") == F.xxhash64(F.lit(END))).select("key", F.col("at").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    extra = []
    if near:
        close = proximity_matches(index).groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("near_items"))
        lengths = lengths.join(close, "key", "left")
        extra = [F.coalesce("near_items", none).alias("near_items")]
    return (lengths.join(phrase_matches(docs, index, doc_id=doc_id, text=text), "key", "left")
            .select("key", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    ((n_hit > 0) & (n_hit >= CONTAMINATED_SHARE * F.col("n_words"))).alias("contaminated"), *extra))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without contaminated documents; all columns and all other rows stay."""
    key, = free_name(docs, "key")
    bad = landed(contamination(docs, items, doc_id=doc_id, text=text).filter("contaminated")
                 .select(F.col("key").alias(key)).distinct(), "contaminated-documents")
    return docs.withColumn(key, row_key(doc_id, text)).join(sent_if_small(bad), key, "left_anti").select(*docs.columns)
