"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Near words are found by walking a trie that is stored as a table of edges.  A
state says how far a word has got, at which node, and whether its one edit is
spent.  At each level all states are joined with the edges of that depth, and a
state whose word and node end together names a near word.  The first half of a
word is walked without an edit, so states are few where the trie is dense;
edits in that half are found by the same walk over the reversed words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import landed

WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word's form must be this many times as frequent as the word.
FORM_RATIO = 2
#: Longer words are compared by halves, since a walk takes a join for each letter.
DEEPEST = 40
FORWARD, BACKWARD = ">", "<"


def text_words(docs: DataFrame, *keep: str, text: str = "text", word: str = "word") -> DataFrame:
    """One row per run of Latin letters, with A-Z in lower case, and the columns `keep`; none for NULL texts."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*keep, F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias(word))


def vocabulary(words: DataFrame, word: str = "word", *, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words with their number of rows, `n`, without short and rare ones."""
    return (words.filter(F.char_length(word) >= least_length).groupBy(F.col(word).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))


def _letter(path: Column, at: Column) -> Column:
    """The letter at a place counted from 0; a path starts with its direction."""
    return F.substring(path, at + 2, F.lit(1))


def _paths(words: DataFrame) -> DataFrame:
    """Each word's two paths through the trie, its length, and the depth from which edits are allowed."""
    length = F.char_length("word")
    ways = F.array(F.struct(F.concat(F.lit(FORWARD), "word").alias("path"), F.floor(length / 2).cast("int").alias("start")),
                   F.struct(F.concat(F.lit(BACKWARD), F.reverse("word")).alias("path"), F.ceil(length / 2).cast("int").alias("start")))
    return words.select(F.inline(ways), length.alias("length"))


def _walked(words: DataFrame) -> DataFrame:
    """Pairs a, b of words that are one edit apart, each pair once, found level by level."""
    paths = landed(_paths(words), "word-paths")
    longest = paths.agg(F.max("length")).first()[0] or 0
    path, at = F.col("path"), F.col("depth")
    edges = landed(
        paths.select("path", "length", F.explode(F.sequence("start", F.col("length") - 1)).alias("depth"))
        .groupBy("depth", F.substring(path, F.lit(1), at + 1).alias("node"), _letter(path, at).alias("letter"))
        .agg(F.max(F.col("length") == at + 1).alias("word_ends")), "trie-edges")
    state = "path string, length int, edit string, node string, word_ends boolean"
    states, found = words.sparkSession.createDataFrame([], state), []
    for depth in range(LEAST_LENGTH // 2 if longest else 0, longest):
        fresh = paths.filter(F.col("start") == depth).select(
            "path", "length", F.lit("").alias("edit"), F.substring("path", 1, depth + 1).alias("node"), F.lit(False).alias("word_ends"))
        steps = states.unionAll(fresh).drop("word_ends").join(edges.filter(F.col("depth") == depth).drop("depth"), "node")
        states = landed(steps.select("path", "length", F.inline(_moves(depth))), "trie-states")
        ended = (F.col("edit") != "") & (F.col("length") == depth + 1 + (F.col("edit") == "left out").cast("int"))
        last_left_out = (F.col("edit") == "") & (F.col("length") == depth + 2) & _may_leave_out(F.lit(depth + 1))
        found.append(states.filter(F.col("word_ends") & (ended | last_left_out)).select("path", "node"))
        states = states.filter(F.col("length") > depth + 1 + (F.col("edit") == "left out").cast("int"))
    if not found:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    plain = lambda way: F.when(F.substring(way, 1, 1) == BACKWARD, F.reverse(F.substring(way, 2, DEEPEST))).otherwise(F.substring(way, 2, DEEPEST))
    return reduce(DataFrame.unionAll, found).select(plain("path").alias("a"), plain("node").alias("b"))


def _may_leave_out(at: Column) -> Column:
    """Of equal letters in a row only the word's last one is left out, so that each near word is found once."""
    other = F.when(F.col("path").startswith(FORWARD), at + 1).otherwise(at - 1)
    return _letter(F.col("path"), at) != _letter(F.col("path"), other)


def _moves(depth: int) -> Column:
    """What becomes of a state at an edge: its letter fits, is replaced by a greater one, or is left out and the next one fits."""
    path, edit, letter = F.col("path"), F.col("edit"), F.col("letter")
    own, following = _letter(path, F.lit(depth)), _letter(path, F.lit(depth + 1))
    to = lambda spent: F.struct(spent.alias("edit"), F.concat("node", "letter").alias("node"), "word_ends")
    fits = F.when(edit == "left out", following).otherwise(own) == letter
    return F.array_compact(F.array(
        F.when(fits, to(edit)),
        F.when((edit == "") & (letter > own), to(F.lit("replaced"))),
        F.when((edit == "") & (letter == following) & _may_leave_out(F.lit(depth)), to(F.lit("left out")))))


def _halved(words: DataFrame) -> DataFrame:
    """Pairs a, b of words one edit apart, the longer one over DEEPEST: one half of such a pair is equal."""
    length, word = F.char_length("word"), F.col("word")
    def halves(of: Column) -> Column:
        left = F.floor(of / 2).cast("int")
        return F.array(F.struct(of.alias("of"), F.xxhash64(F.lit(0), F.substring(word, F.lit(1), left)).alias("half")),
                       F.struct(of.alias("of"), F.xxhash64(F.lit(1), F.substring(word, length - (of - left) + 1, of)).alias("half")))
    long = words.filter(length >= DEEPEST)
    a = long.filter(length > DEEPEST).select(F.col("word").alias("a"), F.inline(F.concat(halves(length), halves(length - 1))))
    b = long.select(F.col("word").alias("b"), F.inline(halves(length)))
    same = F.char_length("a") == F.char_length("b")
    return (a.join(b, ["of", "half"]).filter((~same | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "b").distinct())


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, both ways round: columns word and near.

    `words` has one column, `word`, without repeats, of words of at least LEAST_LENGTH letters.
    """
    pairs = landed(_walked(words.filter(F.char_length("word") <= DEEPEST)).unionAll(_halved(words)), "near-words")
    return pairs.toDF("word", "near").unionAll(pairs.select("b", "a"))


def _roots(forms: DataFrame) -> DataFrame:
    """For each word of `forms` (word, form) the last form that its forms lead to.

    Each step doubles the way looked ahead.  Forms grow in frequency, so there are no circles.
    """
    roots, further = landed(forms.toDF("word", "root"), "roots"), True
    while further:
        ahead = roots.toDF("root", "next")
        roots = landed(roots.select("word", "root").join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        further = not roots.filter(F.col("next").isNotNull()).isEmpty()
        roots = roots.drop("next")
    return roots


def spelling_groups(words: DataFrame, word: str = "word") -> DataFrame:
    """One row per distinct word: word, form, root, n, n_near and form_n.

    `words` has one row per use of a word.  A word's form is its most frequent
    near word, the first in code-point order on a tie, if that is at least
    FORM_RATIO times as frequent; `root` follows forms to the last one.  NULL,
    short and rare words are left out, and an empty table gives no rows.
    """
    known = landed(vocabulary(words, word), "vocabulary")
    near = near_words(known.select("word")).join(known.toDF("near", "near_n"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    form = lambda value: F.when(-F.col("best")["rank"] >= FORM_RATIO * F.col("n"), value)
    formed = landed(known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        form(F.col("best")["near"]).alias("form"), form(-F.col("best")["rank"]).alias("form_n")), "word-forms")
    roots = _roots(formed.filter(F.col("form").isNotNull()).select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
