"""The operators applied to a folder of tables, each as a function of (spark, tables_dir).

Every job works on its whole table. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortpath.llm import bit_sliced_search, byte_bpe, common_lines, language_id, near_duplicates
from cohortpath.llm import packing, quality_rules, repeated_passages, secret_scan, spelling_variants
from cohortpath.llm import token_alignment, token_records, toxicity
from cohortpath.llm.folds import held_out
from cohortpath.session import checkpoint_root, materialize
from cohortpath.sources.tables import table_path

# Ids that end a document in record files and in packed sequences.
END_OF_TEXT, END_OF_PIECE = 2, 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    return byte_bpe.encoding_digests(
        byte_bpe.encode_documents(_table(spark, tables_dir, "documents"), ranks))


def token_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to record files and read back: its place, length and checksum."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    folder = f"{checkpoint_root(spark)}/token-records-{uuid.uuid4().hex}"
    token_records.write_records(_table(spark, tables_dir, "documents"), tokenizer,
                                END_OF_TEXT, folder)
    return token_records.record_digests(token_records.read_records(spark, folder))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from those that aren't held out."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(documents, _table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return secret_scan.secret_report(
        secret_scan.find_secrets(_table(spark, tables_dir, "documents")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that aren't held out."""
    documents = _table(spark, tables_dir, "documents")
    prototypes = language_id.learn_prototypes(documents.where(~held_out()))
    return language_id.identify_languages(documents.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules.quality_verdicts(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "kept")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into windows of 2048 token ids, piece by piece."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    return packing.piece_digests(packing.pack_documents(
        _table(spark, tables_dir, "documents"), tokenizer, END_OF_PIECE))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector, among all rows."""
    vectors = materialize(
        bit_sliced_search.quantised(_table(spark, tables_dir, "embeddings")), "vectors")
    return bit_sliced_search.top_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of every document that an earlier one holds as well."""
    return repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, how many of them others hold too, and a digest of what stays."""
    return common_lines.drop_common_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


# One in so many runs of letters loses a letter, so that the texts hold misspelt words.
SLIPS = 31


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every longer word of the documents with its usual form and the root of its group."""
    written = spelling_variants.written_words(_table(spark, tables_dir, "documents"), 7)
    words = spelling_variants.count_words(spelling_variants.with_slips(written, SLIPS))
    return spelling_variants.group_variants(materialize(words, "vocabulary"))


def tokenizer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    aligned = token_alignment.align_tokenizers(
        _table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(),
        tokenizer_file("piece_bpe_32k.model").read_bytes(), digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best",
                          F.col("weight_sum").alias("count_sum"), F.col("groups").alias("groups_sha256"))
