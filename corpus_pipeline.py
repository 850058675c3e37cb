"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of ``documents``; the last returns where every piece of every
document lies in the training sequences.  ``run`` writes each stage's result as
Parquet in the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.exact_dedup import exact_duplicates
from vinlake.llm.language_id import UNDETERMINED, identify, train
from vinlake.llm.near_dedup import near_duplicates
from vinlake.llm.packing import pack, token_pieces
from vinlake.llm.queries import tokenizer_file
from vinlake.llm.suffix_dedup import remove_repeats
from vinlake.llm.work import intermediate_files, remove, stored, use_small_batches, with_place
from vinlake.session import new_work_dir

ROW = "_document_row"
OTHERS = "_other_columns"
# Of a text's n-grams, in its language.  Labelled documents have 0.24 at least, even
# short ones that are mostly digits; text in other scripts has 0.05 or so.
LEAST_SHARE = 0.1
FEW_ROWS = 100_000  # of about 400 bytes each, every executor gets a copy


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, where no operator
    replaces them."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias(OTHERS))


def as_before(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from what an operator made of ``set_aside(docs)``."""
    own = {c: F.col(c if c in ("doc_id", "text") else f"{OTHERS}.`{c}`") for c in docs.columns}
    return found.select(*((changed.get(c, own[c])).alias(c) for c in docs.columns))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null ones, those without a letter and
    those unlike every language that the labelled documents are in.  Without
    labels there is nothing to compare with, and all texts with letters stay."""
    use_small_batches(spark)
    model = train(docs)
    if not model.slots.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(set_aside(docs), model, least=LEAST_SHARE).where(F.col("lang_pred") != UNDETERMINED)
    return as_before(docs, known)


def kept_rows(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    """The rows that ``find`` keeps.  Only the places of those that go are stored
    and joined; where they are few, no text is moved."""
    rows = with_place(docs, ROW)
    with intermediate_files(docs.sparkSession):
        gone = stored(find(rows, row_key=ROW).where("not kept").select(F.col("row_key").alias(ROW)), "dropped-rows", keep=True)
    join = "broadcast" if gone.count() <= FEW_ROWS else "merge"
    return rows.join(gone.hint(join), ROW, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return kept_rows(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return kept_rows(docs, near_duplicates)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long repeated passages out of the texts.  A character of which a cut
    leaves only some bytes goes as well; texts without a cut stay as they are."""
    cut = remove_repeats(set_aside(docs))
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    text = F.when(F.size("removed") > 0, rest).otherwise(F.col("text"))
    return as_before(docs, cut, text=text, n_chars=F.char_length(text).cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's token ids in sequences of 2048."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result.  A stage's files go
    once the next one's result is written."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with intermediate_files(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
