"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so any policy (a named, versioned choice of
rules) can be applied later with one bitwise AND, without reading texts again,
and the effect of dropping a rule from a policy follows from bit arithmetic on
grouped bits.  All of it is built-in Spark expressions.

Abusive texts are found in two ways: by a list of insults, and by word
beginnings that labelled texts have shown to mark toxic ones, in any language.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import WHITE_SPACE, free_name, landed, word_list
from tabflow.llm.toxicity import FIT_ROWS, STEM_LENGTHS, learn_stems, thinned

#: Words in a window whose repetition counts; a power of two.
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: Common words that dictionaries mark as insults or as abusive, with their usual forms, in English, German, French and
#: Spanish.  Words that are harmless in another of these languages are left out, such as the French `con`.
INSULTS = """
    arsehole asshole assholes bastard bastards bitch bitches coward cowards cretin cretins creep creeps degenerate dimwit
    disgusting dumb dumbass fool fools freak freaks idiot idiotic idiots imbecile imbeciles jerk jerks liar loser losers
    lowlife moron moronic morons motherfucker nitwit pathetic scum scumbag shithead stupid twat useless vermin wanker worthless
    abschaum arschloch arschlöcher blödmann depp deppen drecksack dummkopf dummköpfe ekelhaft erbärmlich hurensohn idioten
    mistkerl missgeburt schlampe schwachkopf schweinehund trottel vollidiot vollpfosten wertlos wichser widerling
    abruti abrutis connard connards connasse crétin crétins débile débiles dégoûtant enculé enfoiré idiote idiotes imbécile
    imbéciles lamentable minable minables pathétique pétasse pouffiasse salaud salauds salope stupide stupides
    asqueroso asquerosa cabrón cabrones capullo despreciable escoria estúpida estúpidas estúpido estúpidos gilipollas idiotas
    idiota imbécil imbéciles inútil malnacido patético patética pendejo pendejos zorra
""".split()
#: Words that are insults only in the company of others: texts about a circus or about refuse have them too.
INSULTS_IN_COMPANY = "clown clowns garbage pig pigs trash abfall schwein schweine ordure ordures basura cerdo cerdos payaso payasos".split()


class Rule(NamedTuple):
    """A named check: `fails` maps the struct of measurements to a boolean column."""

    name: str
    fails: Callable[[Column], Column]


#: The position of a rule is its bit.  Append new rules; never reorder, or stored ledgers change meaning.
RULES = (
    Rule("few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols", lambda m: 4 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: (m["n_lines"] >= 4) & (2 * m["n_dup_lines"] > m["n_lines"])),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 25 * m["n_words"])),
    Rule("shouting", lambda m: 2 * m["n_exclamations"] > m["n_words"]),
    Rule("insults", lambda m: (m["n_insults"] >= 2) & (200 * m["n_insults"] >= m["n_words"])),
    Rule("toxic_words", lambda m: (m["n_toxic_kinds"] >= 2) & (100 * m["n_toxic_words"] >= m["n_words"])),
)

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base-1": ("few_words", "repeated_passages"),
    "corpus-1": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "shouting"),
    "corpus-2": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "shouting", "insults"),
    "corpus-3": ("few_words", "repeated_passages", "symbols", "repeated_lines", "word_length", "shouting", "insults",
                 "toxic_words"),
}


def toxic_stems(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                *, most_rows: int = FIT_ROWS) -> list[str]:
    """Word beginnings that mark toxic texts, learnt from the documents that `labels` marks with 0 or 1.

    About `most_rows` labelled documents are used at most; the result holds 2,000 beginnings at most, and none if
    either class is missing.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(known, "id").select("text", "label")
    return sorted(learn_stems(landed(thinned(rows, "text", most_rows), "labelled-texts"), "text", "label"))


def rule_ledger(docs: DataFrame, text: str = "text", into: str = "ledger", toxic: Collection[str] = ()) -> DataFrame:
    """`docs` with one struct column more: the measurements and `failed`, the bits of the failed rules.

    A NULL text counts as an empty one: all measurements are 0 and it fails
    `few_words`.  Rows stay as they are, repeated ones too.  `into` must be a
    name that `docs` lacks (see `free_name`).  Equal windows of words are
    recognised by their 64-bit hashes.  Without the beginnings of `toxic` words
    (see `toxic_stems`) no text fails `toxic_words`.
    """
    if into.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"column {into} exists already")
    body, words, hashes, ordered, suspects, insults, marked = free_name(
        docs, "body", "words", "hashes", "ordered", "suspects", "insults", "marked")
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    lines = F.filter(F.split(F.col(body), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.withColumn(body, F.coalesce(F.col(text), F.lit(""))).withColumn(words, word_list(F.col(body)))
    measured = (
        _with_window_hashes(split, words, hashes)
        .withColumn(ordered, F.when(has_repeats, F.sort_array(
            F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn(suspects, _suspects(F.lower(body), toxic))
        .withColumn(insults, F.filter(suspects, lambda word: word.isin(INSULTS + INSULTS_IN_COMPANY)))
        .withColumn(marked, F.filter(suspects, lambda word: _begins_with(word, toxic)))
        .withColumn(into, F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(body, F.lit("!")).cast("long").alias("n_exclamations"),
            F.when(F.size(F.array_except(insults, F.array(*map(F.lit, INSULTS_IN_COMPANY)))) > 0, F.size(insults))
            .otherwise(F.lit(0)).cast("long").alias("n_insults"),
            F.size(marked).cast("long").alias("n_toxic_words"),
            F.size(F.array_distinct(marked)).cast("long").alias("n_toxic_kinds"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(_repeated_words(ordered), F.lit(0)).cast("long").alias("n_repeat_words"))))
    bits = (F.when(rule.fails(F.col(into)), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES))
    failed = reduce(Column.bitwiseOR, bits).cast("long")
    # A filter on the ledger must not be moved in front of it, where it would measure every text again for each rule.
    # Filters aren't moved across a generator, so the ledger comes out of one.
    return measured.select(*docs.columns, F.explode_outer(F.array(F.struct(f"{into}.*", failed.alias("failed")))).alias(into))


def _suspects(text: Column, stems: Collection[str]) -> Column:
    """The words of a lower-case text that may be insults or begin with one of the stems, repeats included.

    Few words are left after this one look at each, so the exact tests cost little.
    """
    shortest = STEM_LENGTHS[0]
    heads = sorted({word[:shortest] for word in (*INSULTS, *INSULTS_IN_COMPANY, *stems)})
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]{3,}"), F.lit(0))
    return F.filter(words, lambda word: F.left(word, F.lit(shortest)).isin(heads))


def _begins_with(word: Column, stems: Collection[str]) -> Column:
    lengths = sorted({len(stem) for stem in stems})
    return reduce(Column.__or__, (F.left(word, F.lit(k)).isin([stem for stem in stems if len(stem) == k]) for k in lengths),
                  F.lit(False))


def _with_window_hashes(df: DataFrame, words: str, into: str) -> DataFrame:
    """Add a hash for each window of REPEAT_WINDOW words, in order.

    Words are hashed once; then the hashes of neighbours are joined to hashes
    of 2, 4 and 8 words, so the work doesn't grow with the window's length.
    """
    df, span = df.withColumn(into, F.transform(words, lambda word: F.xxhash64(word))), 1
    while span < REPEAT_WINDOW:
        firsts = F.slice(into, 1, F.greatest(F.size(into) - span, F.lit(0)))
        df = df.withColumn(into, F.transform(firsts, lambda h, i: F.xxhash64(h, F.get(into, i + span))))
        span *= 2
    return df


def _repeated_words(ordered: str) -> Column:
    """Words inside windows that occur more than once, from a column of (hash, position) sorted by hash."""
    def repeats(x: Column, i: Column) -> Column:
        before, after = F.get(ordered, i - 1), F.get(ordered, i + 1)
        return before["hash"].eqNullSafe(x["hash"]) | after["hash"].eqNullSafe(x["hash"])

    starts = F.sort_array(F.transform(F.filter(ordered, repeats), lambda x: x["at"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last"))
    return F.aggregate(starts, none, lambda seen, at: F.struct(
        (seen["words"] + F.least(F.lit(REPEAT_WINDOW), at - seen["last"])).alias("words"), at.alias("last")))["words"]


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule.name in POLICIES[policy])


def passes(ledger: Column, policy: str) -> Column:
    """Whether a document passes a policy: none of the policy's rules has failed."""
    return ledger["failed"].bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """What each rule of a policy does: how many documents fail it, and how many it alone rejects.

    Documents are first counted per combination of failed bits, of which there
    are few however many documents there are.
    """
    mask = policy_mask(policy)
    combos = (ledgers.groupBy(F.col(ledger)["failed"].bitwiseAND(F.lit(mask)).alias("failed"))
              .agg(F.count(F.lit(1)).alias("n")))
    rules = ledgers.sparkSession.createDataFrame(
        [(rule.name, 1 << k) for k, rule in enumerate(RULES) if rule.name in POLICIES[policy]], "rule string, bit long")
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return (rules.join(combos, hit, "left").groupBy("rule", "bit")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this")))
