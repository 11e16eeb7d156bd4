"""Runnable corpus jobs: one function per query, taking ``(spark, folder)``.

``folder`` holds the Parquet tables ``documents``, ``benchmark`` and ``embeddings``. Every job
applies its operator to the whole table and returns one compact row per
document, piece or query; the operators themselves also give texts, spans and
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake.llm import (
    decontamination,
    exact_dedup,
    language,
    lexical_search,
    near_dedup,
    packing,
    pieces,
    privacy,
    token_alignment,
    vector_search,
)
from shopflake.llm import token_files as tokens
from shopflake.llm.frames import read
from shopflake.llm.licenses import find_licenses
from shopflake.llm.pieces import read_model
from shopflake.llm.token_counts import count_tokens
from shopflake.llm.word_ids import read_tokenizer
from shopflake.session import new_run_dir

#: Tokenizer file, in the folder ``TOKENIZER_DIR``, of the jobs that write or pack token ids.
WORD_TOKENIZER = "word_bpe_49k.json"
#: Model file, in the same folder, of the jobs that count, list or align pieces.
PIECE_MODEL = "piece_bpe_32k.model"
#: Byte-level tokenizer, in the same folder, that the pieces are aligned with.
BYTE_TOKENIZER = "byte_bpe_50k.json"


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document, and which document stays."""
    return exact_dedup.duplicate_groups(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"),
                                  read_tokenizer(None, WORD_TOKENIZER), end_id=1)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and read them back."""
    path = new_run_dir(spark, "token-files")
    tokens.write_token_files(read(spark, folder, "documents"),
                                   read_tokenizer(None, WORD_TOKENIZER), end_id=2, path=path)
    return tokens.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that was kept back, so accuracy can be measured on it.
    """
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.identify(docs, language.learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    found = privacy.find_private(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*privacy.PATTERNS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select(
        "doc_id", *[privacy.count_kind(F.col("spans"), k).alias(f"n_{k}")
                    for k in privacy.PATTERNS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of each document, linked on pairs of words."""
    return near_dedup.near_duplicates(read(spark, folder, "documents"), shingle=2, percent=80)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens in each document under the piece model."""
    return count_tokens(read(spark, folder, "documents"), read_model(None, PIECE_MODEL))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    return pieces.code_documents(read(spark, folder, "documents"), read_model(None, PIECE_MODEL))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices inside the documents."""
    return find_licenses(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    points = read(spark, folder, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding"), 256).alias("vector"))
    return vector_search.top_k(points, F.col("vec_id") % 50 == 0, k=5)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of which benchmark items."""
    found = decontamination.find_contamination(read(spark, folder, "documents"),
                                               read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share the most telling words with each benchmark item."""
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=50)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the byte-level tokenizer and of the piece model match in each document."""
    found = token_alignment.align_documents(
        read(spark, folder, "documents"), read_tokenizer(None, BYTE_TOKENIZER), read_model(None, PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
