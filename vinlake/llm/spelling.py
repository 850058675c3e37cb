"""Grouping of spelling variants through the rotations of marked words.

Every word gets an end mark and is rotated so that each of its characters comes
last once.  Two words that differ in one replaced character share the rotation up to
that character, and a word that lacks it has this prefix as a whole rotation.
Sorted rotations therefore hold all words one edit apart next to each other, as
the range of one prefix.  A range has at most one word for each character of the
alphabet and one more, so it is scanned without forming pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake.llm.work import intermediate_files, stored

# A-Z, a-z and U+00C0 to U+00FF.
LETTER_RUN = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\x00"
LEAST_LETTERS = 6
LEAST_COUNT = 5
DOMINANCE = 5  # a form is so many times as frequent as its variant


def letter_runs(text: Column, least: int = LEAST_LETTERS) -> Column:
    """The maximal runs of ``least`` Latin letters or more, A-Z lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"({LETTER_RUN}{{{least},}})"), F.lit(1))


def word_counts(words: DataFrame, least: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n`` for the words of ``least`` characters or more that
    occur ``count`` times in the arrays ``words``."""
    every = words.select(F.explode("words").alias("word")).where(F.char_length("word") >= least)
    return every.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def rotations(counts: DataFrame) -> DataFrame:
    """``prefix``, ``word``, ``n`` and ``kind`` of every rotation: 'whole', or
    without its last character, which is 'first' or a 'later' one of equal
    neighbours.  Leaving out either of two equal neighbours gives the same word,
    so only the first counts as an insertion."""
    cut = """transform(sequence(0, char_length(word)), i -> struct(
        substring(word, i + 1) || end || substring(word, 1, i) as prefix, 'whole' as kind))"""
    skip = """transform(sequence(1, char_length(word)), i -> struct(
        substring(word, i + 1) || end || substring(word, 1, i - 1) as prefix,
        if(i > 1 and substring(word, i, 1) = substring(word, i - 1, 1), 'later', 'first') as kind))"""
    marked = counts.withColumn("end", F.lit(END))
    return marked.select("word", "n", F.inline(F.concat(F.expr(cut), F.expr(skip))))


def neighbours(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (words one edit away) and ``nearest`` (-n and word of
    the most frequent, the first by code points of equal ones)."""
    ranges = (
        rotations(counts)
        .repartitionByRange("prefix")
        .sortWithinPartitions("prefix")
        .groupBy("prefix")
        .agg(F.collect_list(F.struct("word", "n", "kind")).alias("words"))
        .where("size(words) > 1")
    )
    near = """filter(words, o -> o.word != w.word and if(w.kind = 'whole', o.kind = 'first', o.kind != 'whole' or w.kind = 'first'))"""
    scanned = ranges.selectExpr(f"inline(transform(words, w -> struct(w.word as word, transform({near}, o -> struct(-o.n as order, o.word as word)) as near)))")
    return scanned.where("size(near) > 0").groupBy("word").agg(
        F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("nearest")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``) with ``root``, the end of the chain of forms.
    Each step doubles the length followed; a chain grows with the logarithm of
    the largest count."""
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(words: DataFrame) -> DataFrame:
    """One row for each frequent word of the arrays ``words``: ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one insertion, deletion or replacement
    away, if it occurs at least five times as often; ``root`` is where following
    forms ends, the word itself if it has none.  Null arrays and words count as
    absent; words must not hold the character U+0000.
    """
    with intermediate_files(words.sparkSession):
        counts = stored(word_counts(words), "word-counts")
        wins = -F.col("nearest.order") >= DOMINANCE * F.col("n")
        forms = counts.join(neighbours(counts), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(wins, F.col("nearest.word")).alias("form"), F.when(wins, -F.col("nearest.order")).alias("form_n"),
        )
        found = with_roots(stored(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
        return stored(found, "spelling", keep=True)
