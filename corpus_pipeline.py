"""Turn a table of documents into packed training sequences, stage by stage.

``run(spark, tables_dir)`` writes each stage's result as Parquet under the shared
checkpoint folder and reads it again, so a lost executor costs one stage at most. What a
stage writes on the way is removed when it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.llm import language_id, near_duplicates, packing, repeated_passages, secret_scan
from cohortpath.llm.folds import held_out
from cohortpath.llm.jobs import END_OF_PIECE, tokenizer_file
from cohortpath.session import materialize, materialize_result

SIMILAR_PERCENT = 80  # shared shingles from which a document counts as a near-duplicate


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    prototypes = language_id.learn_prototypes(docs.where(~held_out()))
    return (language_id.identify_languages(docs, prototypes)
            .where(~F.col("lang_pred").eqNullSafe(language_id.UNDETERMINED)).select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the least doc_id.

    Rows are told apart by a key of their own, as a doc_id may be missing or repeated.
    """
    return materialize_result(spark, lambda: _one_of_each_group(docs), "kept-rows")


def _one_of_each_group(docs: DataFrame) -> DataFrame:
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(
        rows.select(F.col("_row").alias("doc_id"), "text"), SIMILAR_PERCENT)
    kept = (rows.select("_row", "doc_id")
            .join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take passages that an earlier document holds out of the later ones."""
    passages = materialize_result(spark, lambda: repeated_passages.repeated_passages(docs), "passages")
    return _with_length(repeated_passages.cut_passages(docs, passages))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mask in place of every secret."""
    return _with_length(secret_scan.find_secrets(docs, mask=secret_scan.MASK).drop("secrets"))


def pack_into_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode all texts and pack them into windows; a row per piece, with its ids."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    return packing.pack_documents(docs, tokenizer, END_OF_PIECE)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", keep_texts_in_a_language),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_found_secrets),
    ("packing", pack_into_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_result(
            spark, lambda: stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
