"""Learn abusive word stems from labelled documents using only native Spark expressions.

A hand-written blocklist covers one language and misses inflected forms. Here every word prefix is
a candidate stem, and it is *predictive* if it is far more frequent in toxic texts than in clean
ones. Each toxic text then votes for the stems of its two most predictive words, so a stem that only
co-occurs with abuse gets no votes. Words count once per text so a repetitive text cannot dominate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    least,
    left,
    lit,
    log,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from adledger.llm.columns import empty_if_null
from adledger.scratch import materialize

SAMPLE_ROWS_PER_LABEL = 2000
MAX_STEMS = 200

# End-of-word marker for stems that must match a whole word.
WORD_END = "$"

_SHORTEST, _LONGEST = 2, 12
_MIN_LIFT = 20
_MIN_TOXIC_USES = 5
_VOTING_WORDS = 2
_MIN_VOTES = 3

# A shorter stem matches more unseen words, so it must score this factor higher per letter dropped.
_GAIN_PER_LETTER = 1.03


def learn_stems(
    docs_df: DataFrame, labels_df: DataFrame, sample_rows: int = SAMPLE_ROWS_PER_LABEL
) -> list[str]:
    """Return up to ``MAX_STEMS`` lowercase stems that predict the ``toxic`` label.

    Stems are fitted on the full text of at most ``sample_rows`` documents per class, sampled by a
    hash of ``doc_id``. Label rows with nulls are ignored, and an id with conflicting labels is
    toxic. Duplicate ids, duplicate texts and most near-duplicates count once; null or empty texts
    are skipped. The result is empty unless both classes have examples. Other columns are ignored.
    """
    examples_df = materialize(
        _examples(docs_df, labels_df, sample_rows), "labelled-texts"
    )
    word_totals = dict(examples_df.groupBy("toxic").agg(F.sum(size("words"))).collect())
    if len(word_totals) < 2:
        return []
    words_df = examples_df.select("example", "toxic", explode("words").alias("word"))
    predictive_df = _find_predictive_stems(
        words_df, word_totals[False] / word_totals[True]
    )
    top_stems = F.slice(sort_array(collect_list("best"), asc=False), 1, _VOTING_WORDS)
    votes_df = (
        words_df.filter("toxic")
        .withColumn("stem", explode(_word_prefixes(col("word"))))
        .join(materialize(predictive_df, "telling-stems"), "stem")
        .groupBy("example", "word")
        .agg(F.max(struct("evidence", "stem")).alias("best"))
        .groupBy("example")
        .agg(top_stems.alias("favourites"))
        .select(explode(array_distinct("favourites.stem")).alias("stem"))
        .groupBy("stem")
        .count()
        .filter(col("count") >= _MIN_VOTES)
    )
    return [row.stem for row in votes_df.orderBy(desc("count"), "stem").take(MAX_STEMS)]


def _examples(docs_df: DataFrame, labels_df: DataFrame, sample_rows: int) -> DataFrame:
    """Return each sampled text's distinct words, deduplicated by shingle MinHash (``example``)."""
    doc_labels_df = (
        labels_df.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("toxic").alias("toxic"))
    )
    toxic_df, clean_df = (
        doc_labels_df.filter(condition)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        for condition in ("toxic", "not toxic")
    )
    tokens = array_remove(split(lower(empty_if_null("text")), r"\P{L}+"), "")
    words = col("words")
    shingles = transform(words, lambda _, i: xxhash64(F.slice(words, i + 1, 3)))
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("toxic", tokens.alias("words"))
        .groupBy("toxic", array_min(shingles).alias("example"))
        .agg(F.min(array_distinct(words)).alias("words"))
        .filter(size("words") > 0)
    )


def _find_predictive_stems(
    words_df: DataFrame, clean_to_toxic_ratio: float
) -> DataFrame:
    """Return each predictive ``stem``, with its toxic log-likelihood ratio as ``evidence``."""
    # Add-one smoothing of the clean count stops rare stems from looking predictive by chance.
    lift = clean_to_toxic_ratio * col("in_toxic") / (col("in_clean") + 1)
    score = col("in_toxic") * log(lift) * F.pow(_GAIN_PER_LETTER, F.length("stem"))
    return (
        words_df.groupBy("word")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_clean"),
        )
        .withColumn("stem", explode(_word_prefixes(col("word"))))
        .groupBy("stem")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .filter((lift >= _MIN_LIFT) & (col("in_toxic") >= _MIN_TOXIC_USES))
        .select("stem", score.alias("evidence"))
    )


def _word_prefixes(word: Column) -> Column:
    terminated_word = concat(word, lit(WORD_END))
    lengths = sequence(lit(_SHORTEST), least(F.length(terminated_word), lit(_LONGEST)))
    return transform(lengths, lambda length: left(terminated_word, length))
