"""Queries that run each operator on a full table in a data directory, hashing long outputs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from adledger.llm import quality, recipe
from adledger.llm.columns import empty_if_null, word_count
from adledger.llm.html_extraction import extract_main_text
from adledger.llm.jaccard_join import find_near_duplicate_components
from adledger.llm.language_model import score_texts, train_language_model
from adledger.llm.line_dedup import drop_common_lines
from adledger.llm.pieces import encode_and_decode
from adledger.llm.sharding import assign_shards
from adledger.llm.token_counts import count_tokens
from adledger.llm.top_k import top_k_products
from adledger.llm.unigram_baseline import score_unigrams
from adledger.scratch import materialize


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and find the top 20 inner products for every 20th."""
    quantized = transform(
        col("embedding").cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(64 * x)),
    )
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with bigram and unigram models, holding out a seventh from training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = _texts(spark, data_dir).withColumn("held_out", held_out.eqNullSafe(True))
    model = train_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    return score_unigrams(score_texts(docs, model), model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping each in only one document."""
    return drop_common_lines(_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, base rule failure flag and overall quality result."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rules = recipe.build_corpus_rules(spark, data_dir)
    results = quality.evaluate_quality(
        _texts(spark, data_dir), rules, report=metric_names
    )
    base_failed = quality.TOO_SHORT.rejects(
        results
    ) | quality.REPEATED_PASSAGES.rejects(results)
    return results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, flagging those over 1,024 tokens."""
    tokenizer_file = recipe.tokenizer_path(recipe.COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(_texts(spark, data_dir), tokenizer_file).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > 1024).alias("over_limit"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.9 on 3-word shingles."""
    return find_near_duplicate_components(
        _texts(spark, data_dir), width=3, threshold=0.9
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of their decoded text."""
    model_file = recipe.tokenizer_path(recipe.PIECE_MODEL, tokenizer_dir)
    return encode_and_decode(_texts(spark, data_dir), model_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample training documents, one row each per epoch, using word counts as token counts."""
    word_counts = _read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", word_count(col("text")).alias("n_tokens")
    )
    return recipe.mix_corpus(
        materialize(word_counts, "word-counts"), col("n_tokens"), seed
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards of equal row count, clustered by language, source and size."""
    text = empty_if_null("text")
    metadata = _read_table(spark, data_dir, "documents").select(
        *("doc_id", "lang", "source"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata, "metadata"), ["lang", "source", "size"], 8
    ).select(
        *("doc_id", "size", "text_crc32"),
        lit("rows").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
        *("lang", "source", "curve_index"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table(spark, data_dir, "documents").select("doc_id", "text")
