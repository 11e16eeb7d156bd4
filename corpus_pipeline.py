"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it left, and all but the last
return documents with the same columns:

* ``language`` rejects texts that are in no language and labels unlabelled ones,
* ``exact_duplicates`` leaves one document of each text,
* ``near_duplicates`` leaves one document of each group of similar texts; pairs of
  words are compared, so that copies with many small edits are still recognised,
* ``personal_data`` masks personal data and the words that give it away,
* ``packing`` cuts and packs the documents' tokens into sequences.

Between stages the documents are written as Parquet to the shared folder and read
again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflake.llm import exact_dedup, language, near_dedup, packing, privacy
from shopflake.llm.frames import read, saved
from shopflake.llm.jobs import WORD_TOKENIZER
from shopflake.llm.word_ids import read_tokenizer


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language.keep_identified(docs, language.learn(docs))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs, shingle=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    masked = privacy.mask_private(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, read_tokenizer(None, WORD_TOKENIZER), end_id=1)


STAGES = [
    ("language", identify_language),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
