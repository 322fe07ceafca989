"""Corpus-specific operator configuration: quality rules, mixture weights and tokenizers."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from adledger import files
from adledger.llm.abusive_stems import learn_stems
from adledger.llm.columns import unique_column_name
from adledger.llm.mixing import MixtureLevel, Mixture, mix_sources
from adledger.llm.quality import DEFAULT_RULES, Rule, make_blocked_stems_rule

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Sources in each curated domain. All other sources belong to the web domain.
CURATED_SOURCES = {
    "encyclopedias": ("src10", "src11", "src12", "src13", "src14", "src15"),
    "books": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "encyclopedias": 0.3, "books": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "es": 0.16, "fr": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.04
BUDGET_SHARE = 0.8


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_corpus_rules(spark: SparkSession, data_dir: str) -> tuple[Rule, ...]:
    """Return the default quality rules, plus an abuse rule learned from ``labels`` if present."""
    labels_path = f"{data_dir}/labels.parquet"
    if not files.list_names(spark, labels_path):
        return DEFAULT_RULES
    read_parquet = spark.read.parquet
    stems = learn_stems(
        read_parquet(f"{data_dir}/documents.parquet"), read_parquet(labels_path)
    )
    return (*DEFAULT_RULES, make_blocked_stems_rule("learned_abuse", stems))


def mix_corpus(docs: DataFrame, token_count: Column, seed: int = 0) -> DataFrame:
    """Apply ``mix_sources`` by domain, then ``lang``, then ``source``, weighting sources equally."""
    curated_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in CURATED_SOURCES.items()
    )
    domain_col = unique_column_name(docs, "domain")
    levels = (
        MixtureLevel(domain_col, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source"),
    )
    with_domain = docs.withColumn(domain_col, coalesce(*curated_cases, lit("web")))
    return mix_sources(
        with_domain, Mixture(levels, share=BUDGET_SHARE, seed=seed), token_count
    ).drop(domain_col)
