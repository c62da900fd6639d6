"""Group spelling variants: words one edit apart, found with bit-sliced position indexes.

An edit inserts, deletes or replaces one code point. A block of the vocabulary is
indexed by a bitset for every position and letter, with a bit for each word that
has the letter there. A word is looked up letter by letter, for all words of its
block at once: one set tracks those without an error so far, one those with a
replaced letter, and one, read one position further on, those with a letter more.

Two words that differ by one edit agree before or after the middle. Blocks
therefore hold the words that share one half, and a pair is found in exactly one
of them: in the latter kind only if the words differ before the middle. Where a
half is common to more than ``MOST_WORDS`` words, the other half is cut again,
down to a single letter, so no block grows with the vocabulary.

Null texts have no words. An empty table, or one without words that are long and
frequent enough, gives no rows. Repeated rows count each for itself.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.sources.store import materialize

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
MOST_WORDS = 4096
BUCKET_WORDS = 1 << 16
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def vocabulary(texts: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """``word`` (A to Z in lower case) and its occurrences ``n`` in all ``text``."""
    found = texts.select(F.explode(letter_runs(F.col("text"))).alias("word")).filter(F.length("word") >= shortest)
    return (found.groupBy("word").count()  # before changing case, which is slower than counting
            .groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n")).filter(F.col("n") >= fewest))


def halved(parts: DataFrame) -> DataFrame:
    """Cut each part's free middle in two: one block fixes the first half, one the second.

    ``size`` is the length of the shorter word of a pair; ``head`` and ``tail``
    are the code points fixed on each side.
    """
    half = F.floor((F.col("size") - F.col("head") - F.col("tail")) / 2).cast("int")
    cut = F.col("head") + half
    block = lambda head, tail: F.struct(head.alias("head"), tail.alias("tail"))
    both = F.array(block(cut, F.col("tail")), block(F.col("head"), F.col("size") - cut))
    return (parts.select("word", "n", "size", F.explode(both).alias("b")).select("word", "n", "size", "b.*")
            .withColumn("fixed", F.concat(F.substring("word", F.lit(1), F.col("head")), F.lit(" "), F.right("word", F.col("tail")))))


def similar_words(words: dict[str, int], size: int, head: int, tail: int) -> list[tuple[str, str]]:
    """Pairs of a word of length ``size`` and one of that length or one more, for a block (see ``halved``)."""
    names, index = list(words), defaultdict(int)
    longer = 0
    for k, word in enumerate(names):
        bit = 1 << k
        longer |= bit * (len(word) > size)
        for at in range(head, len(word) - tail):
            index[at, word[at]] |= bit
    every = (1 << len(names)) - 1
    same = every & ~longer
    found = []
    for k, word in enumerate(names):
        if len(word) > size:
            continue
        exact, replaced, added = every, 0, every
        for at in range(head, size - tail):
            here = index.get((at, word[at]), 0)
            replaced = replaced & here | exact & ~here
            exact &= here
            added = added & index.get((at + 1, word[at]), 0) | exact
        near = replaced & same | added & longer
        if tail:
            near &= ~exact  # these differ after the middle: another block's pair
        while near:
            low = near & -near
            other = names[low.bit_length() - 1]
            if len(other) > size or word < other:  # words of equal length find each other twice
                found.append((word, other))
            near ^= low
    return found


def near_pairs(words: DataFrame, folder: str) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for both directions of every pair one edit apart."""
    length = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).filter("size > 0")
    parts = halved(whole.select("*", F.lit(0).alias("head"), F.lit(0).alias("tail")))
    key, pairs, step = ["size", "head", "tail", "fixed"], None, 0

    def search(bucket: pa.Table) -> pa.Table:
        blocks = defaultdict(dict)
        for word, n, *block in zip(*(bucket.column(c).to_pylist() for c in ("word", "n", *key))):
            blocks[tuple(block)][word] = n
        rows = [row for (size, head, tail, _), held in blocks.items() if len(held) > 1
                for a, b in similar_words(held, size, head, tail) for row in ((a, b, held[b]), (b, a, held[a]))]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.int64()))],
                        ["word", "near", "near_n"])

    while True:
        sizes = materialize(parts.groupBy(*key).agg(F.count("*").alias("held")).filter("held > 1"), folder, f"blocks-{step}")
        divisible = (F.col("held") > MOST_WORDS) & (F.col("size") - F.col("head") - F.col("tail") > 1)
        rows, large = sizes.agg(F.sum(F.when(~divisible, F.col("held"))), F.count_if(divisible)).first()
        shared = parts.join(sizes, key)
        bucket = F.pmod(F.xxhash64(*key), F.lit(1 + (rows or 0) // BUCKET_WORDS))
        found = shared.filter(~divisible).groupBy(bucket).applyInArrow(search, "word string, near string, near_n long")
        pairs = found if pairs is None else pairs.unionByName(found)
        if not large:
            return pairs
        parts, step = halved(materialize(shared.filter(divisible), folder, f"parts-{step}")), step + 1


def group_variants(texts: DataFrame, folder: str, shortest: int = 6, fewest: int = 5, ratio: int = 5) -> DataFrame:
    """The vocabulary of all ``text`` with each word's usual form.

    Gives ``word``, its occurrences ``n``, its near words ``n_near``, its
    ``form`` (the near word that occurs most, if at least ``ratio`` times as
    often; ties go to the first in code-point order) with ``form_n``, and
    ``root``, where the chain of forms ends. Words have at least ``shortest``
    code points and ``fewest`` occurrences. Only ``text`` is read; intermediate
    tables go to ``folder``, which all machines share.
    """
    words = materialize(vocabulary(texts, shortest, fewest), folder, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    near = near_pairs(words, folder).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = materialize(words.join(near, "word", "left")
                        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
                                F.when(usual, -F.col("best.less")).alias("form_n")), folder, "forms")
    # Every step doubles the distance to the root that has been covered.
    chains, step, moved = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), 0, 1
    while moved:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = materialize(chains.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                             folder, f"chains-{step}")
        moved, step = chains.filter("moved").count(), step + 1
        chains = chains.drop("moved")
    return forms.join(chains, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
