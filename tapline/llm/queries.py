"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm import mixing, packing, quality, toxicity
from tapline.llm.language_models import fit_ppm_model, fit_unigram_model
from tapline.llm.nearest import top_inner_products
from tapline.llm.polytope import cluster_embeddings
from tapline.llm.repeats import remove_repeats
from tapline.llm.scoring import score_documents
from tapline.llm.simhash import cluster_by_simhash
from tapline.sources import files

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 100
SOURCE_WEIGHTS, MAX_EPOCHS = (5, 2, 1), 3
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 0

# Holdout split for each model, as (number of folds, fold excluded from training).
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)
LANGUAGE_FOLD = (5, 1)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest ID in its cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces = build_document_pieces(read_table(spark, sf_dir, "documents"))
    checksummed = pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def repeated_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much duplicate text is removed from each document and a hash of what remains."""
    cleaned = remove_repeats(read_table(spark, sf_dir, "documents"), MIN_REPEAT_BYTES)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_top_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top five neighbours by inner product for every 50th embedding."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return top_inner_products(embeddings, F.col("vec_id") % 50 == 0, k=5, scale=256)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count at cosine >= 0.9 and its cluster's representative."""
    return cluster_embeddings(read_table(spark, sf_dir, "embeddings"), min_cosine=0.9)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_mix_plan(read_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under the PPM model and a unigram baseline."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_FOLD)
    models = {
        "word": fit_unigram_model(docs, ~is_held_out),
        "byte": fit_ppm_model(docs, ~is_held_out),
    }
    train_tokens = models["word"].table.agg(F.sum("count")).first()[0]
    return score_documents(docs, models).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("word_units").alias("n_tokens"),
        F.col("word_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.col("word_log_p").alias("base_score"),
        F.col("byte_log_p").alias("score"),
        (F.col("byte_log_p") / F.col("byte_units") / -F.log10(F.lit(2))).alias(
            "bits_per_byte"
        ),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of flagged sentences."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, sf_dir, "toxic", TOXICITY_FOLD)
    )
    n_offending = F.size("offending").cast("long").alias("n_offending")
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(TOXICITY_FOLD), n_offending
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of being high quality."""
    docs = read_table(spark, sf_dir, "documents")
    forest = quality.fit_quality(
        docs, read_training_labels(spark, sf_dir, "quality", QUALITY_FOLD)
    )
    return quality.score_quality(docs, forest).select(
        *_prediction_columns(QUALITY_FOLD)
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the mix, cycling weights 5, 2, 1 over the sorted sources, for at most three epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_epochs=MAX_EPOCHS)


def build_document_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split documents into pieces for packing.

    `tokenizer_dir` defaults to the local directory in the `TOKENIZER_DIR` environment variable.
    """
    base_dir = tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    return packing.tokenize_and_split(
        docs, files.join(base_dir, TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `sf_dir`."""
    return spark.read.parquet(files.join(sf_dir, f"{name}.parquet"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, holdout_fold: tuple[int, int]
) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding the holdout fold."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*holdout_fold))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _prediction_columns(holdout_fold: tuple[int, int]) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return ["doc_id", in_fold(*holdout_fold).alias("held_out"), "score", predicted]
