"""From raw documents to a mixed, tokenized training corpus, in five stored stages.

Each stage consumes the previous stage's output, and all but the last preserve their input columns.
See each stage's operator for how it handles nulls, empty or very long texts, duplicate rows and
empty tables. The first stage filters out null and empty texts.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct

from adledger.llm import recipe
from adledger.llm.columns import word_count
from adledger.llm.jaccard_join import drop_near_duplicates
from adledger.llm.line_dedup import drop_common_lines
from adledger.llm.pieces import encode_and_decode
from adledger.llm.quality import filter_by_quality
from adledger.scratch import materialize_and_clean_up
from adledger.session import start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Abuse detection learns from labels in ``sf_dir``."""
    return filter_by_quality(docs, recipe.build_corpus_rules(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping one, and update ``n_chars``."""
    deduped_df = drop_common_lines(_with_row_struct(docs, "doc_id", "text"))
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return deduped_df.select(row.alias("row")).select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target weights. A document sampled in two epochs appears twice."""
    packed_df = _with_row_struct(docs, "doc_id", "lang", "source")
    return recipe.mix_corpus(packed_df, word_count(col("row.text"))).select("row.*")


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece ``ids`` and flag whether the round trip is lossless."""
    model_file = recipe.tokenizer_path(recipe.PIECE_MODEL)
    return encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), model_file
    ).select(
        *("doc_id", "lang", "source", "ids"),
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixture", source_mixture),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each in the checkpoint directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def _with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and nest the full ``row`` in a struct to avoid output name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(start_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
