"""Jobs over the tables of one folder, each a thin use of an operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.byte_bpe import encode_and_decode
from vinlake.llm.exact_dedup import duplicates_in_batches
from vinlake.llm.language_id import identify, train
from vinlake.llm.language_model import count_words, score_documents
from vinlake.llm.near_dedup import near_duplicates
from vinlake.llm.nearest import nearest_neighbours
from vinlake.llm.packing import pack, token_pieces
from vinlake.llm.repetition import judge_repetition
from vinlake.llm.suffix_dedup import remove_repeats
from vinlake.llm.token_files import read_token_files, write_token_files
from vinlake.llm.url_filter import judge_urls
from vinlake.session import new_work_dir

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
LONG_TEXT = 1000  # characters


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def part_of(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to; null ids are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text.

    Long documents come as a first batch and the rest is compared with their
    index, so the longest original of a text stays."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    long = F.coalesce(F.char_length("text") >= LONG_TEXT, F.lit(False))
    return duplicates_in_batches([docs.where(long), docs.where(~long)])


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three of four folds."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = part_of(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document's ids lies in sequences of 2048."""
    pieces = token_pieces(table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Start, number and checksum of each document's ids, read back from files."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level ids, and of what they decode to."""
    coded = encode_and_decode(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of every document, learned from nine of ten folds."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = part_of(F.col("doc_id"), 10) == 0
    scores = score_documents(docs, count_words(docs.where(~held_out)), tokenizer_file("piece_bpe_32k.model"))
    return scores.withColumn("held_out", held_out)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of similar texts that each document belongs to."""
    return near_duplicates(table(spark, sf_dir, "documents")).drop("row_key")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is removed as repeated, and a digest of the rest."""
    cut = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.first)")
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def repetition_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, symbols and repeats of every document, and whether it stays."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge_repetition(table(spark, sf_dir, "documents")).select(*first, "repeated_share", "longest_share")
