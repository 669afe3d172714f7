"""Spelling variants: words that differ from a much more frequent one by a single character.

Words are marked with a terminator and written in all their rotations.  Leaving out
the last character of a rotation leaves out any one character of the word: two words
that differ there by a replacement then agree, and so does the word that lacks the
character altogether with its own whole rotation.  Sorting the shortened and the
whole rotations brings such words side by side; one scan over each group finds
every word's neighbours.  A group has at most one word per letter of the alphabet,
and one more, however large the corpus is.

Everything is DataFrame expressions: sorts, windows and aggregations over the vocabulary.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.ranking import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
TERMINATOR = "\x00"


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n.

    Words are the longest runs of LETTERS, with A-Z lower-cased, of at least
    ``min_length`` characters and ``min_count`` occurrences.  Null texts have none;
    repeated rows count each time.
    """
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """Words with neighbours: word, n_near, and the most frequent neighbour (near, near_n).

    Neighbours differ by exactly one inserted, deleted or replaced character.
    ``words`` has distinct words (without TERMINATOR) and their n; of equally
    frequent neighbours the smallest in code-point order is named.
    """
    size = F.length("word")
    marked = F.concat("word", F.lit(TERMINATOR))
    at = F.col("at")  # 1 for the first character
    rotations = words.select("word", "n", F.explode(F.sequence(F.lit(1), size + 1)).alias("at")).select(
        "word",
        "n",
        F.inline(
            F.array(
                F.struct(
                    F.concat(F.substring(marked, at, size + 1), F.substring(marked, F.lit(1), at - 1)).alias("rotation"),
                    F.lit(True).alias("whole"),
                    F.lit(False).alias("first"),
                ),
                F.struct(  # the same without the character at this place
                    F.when(
                        at <= size,
                        F.concat(F.substring(marked, at + 1, size + 1), F.substring(marked, F.lit(1), at - 1)),
                    ).alias("rotation"),
                    F.lit(False).alias("whole"),
                    # a deletion within "ll" gives the same word at both places; it counts at the first
                    ((at == 1) | (F.substring(marked, at, F.lit(1)) != F.substring(marked, at - 1, F.lit(1)))).alias("first"),
                ),
            )
        ),
    )
    group = Window.partitionBy("rotation")
    sorted_group = group.orderBy(F.desc("n"), "word")
    entry = F.struct((-F.col("n")).alias("minus_n"), "word")
    scanned = rotations.where(F.col("rotation").isNotNull()).select(
        "word",
        "whole",
        "first",
        F.count(F.when(~F.col("whole"), 1)).over(group).alias("shortened"),
        F.count(F.when(F.col("first"), 1)).over(group).alias("deletions"),
        F.max("whole").over(group).alias("has_whole"),
        F.when(F.row_number().over(sorted_group) == 1, F.lead(entry).over(sorted_group))
        .otherwise(F.first(entry).over(sorted_group))
        .alias("best"),
    )
    near = F.when(F.col("whole"), F.col("deletions")).otherwise(
        F.col("shortened") - 1 + (F.col("has_whole") & F.col("first")).cast("int")
    )
    return (
        scanned.where(F.col("best").isNotNull())
        .groupBy("word")
        .agg(F.sum(near).alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("near"), (-F.col("best.minus_n")).alias("near_n"))
    )


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Form and root of every word of ``words`` (distinct word, n).

    A word's ``form`` is its most frequent neighbour, if that occurs at least
    ``times`` (2 or more) times as often; ``root`` is the last word reached by
    following forms, the word itself if it has none.  Returns word, form, root, n,
    n_near (number of neighbours) and form_n.  No words give no rows.
    """
    words = cut_lineage(words.select("word", "n"))
    accepted = F.col("near_n") >= times * F.col("n")
    found = cut_lineage(
        words.join(near_words(words), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(accepted, F.col("near")).alias("form"),
            F.when(accepted, F.col("near_n")).alias("form_n"),
        )
    )
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:  # each turn doubles the steps followed; counts double with every step, so there are few
        onward = roots.toDF("root", "next")
        moved = cut_lineage(roots.join(onward, "root", "left").select("word", "root", "next"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where(F.col("next").isNotNull()).isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
