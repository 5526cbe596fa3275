"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exp,
    expr,
    struct,
    xxhash64,
)

from tallyhall.llm.kneser_ney import LanguageModel, log_probabilities
from tallyhall.llm.tables import select_id_and_text
from tallyhall.sources.scratch import materialize

# Perplexities are ranked in histogram bins of 0.001 nats per token, about 0.1% wide.
_STEPS_PER_NAT = 1_000


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int | None = None
) -> DataFrame:
    """Return `doc_id` and `text` for documents labelled as high quality and non-toxic.

    Null labels don't qualify. If `max_documents` is set, return a deterministic pseudo-random
    sample of at most that many documents.
    """
    trusted_ids = (
        labels.filter("quality = 1 AND toxic = 0").select("doc_id").dropna().distinct()
    )
    if max_documents is not None:
        trusted_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_documents
        )
        trusted_ids = broadcast(trusted_ids)
    return select_id_and_text(docs).join(trusted_ids, "doc_id", "left_semi").distinct()


def classify_by_perplexity(
    docs: DataFrame, model: LanguageModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return `lang`, `n_tokens`, `perplexity`, `threshold` and `kept` for each `doc_id`.

    The threshold is the `keep_quantile` quantile of perplexity within each language, rounded up to
    the next bin edge. Documents tied at the threshold are kept. Texts that are null or have no
    words get a null perplexity and are not kept. Null languages and ids are treated as regular
    values. Rows that share an id are scored as one document, using their minimum `lang`. Empty
    input returns no rows, and other columns are ignored.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    languages = docs.groupBy(col("doc_id").alias("described")).agg(
        struct(F.min("lang").alias("lang")).alias("language"),
        count("*").alias("end_marks"),
    )
    scored = log_probabilities(docs, model).join(
        languages, expr("doc_id <=> described")
    )
    entropy = expr("IF(n_tokens > end_marks, -log_probability / n_tokens, NULL)")
    scored = scored.select("doc_id", "language", "n_tokens", entropy.alias("entropy"))
    entropy_bin = ceil(col("entropy") * _STEPS_PER_NAT)
    scored = materialize(scored.withColumn("step", entropy_bin), "perplexities")
    thresholds = materialize(_histogram_quantiles(scored, keep_quantile), "thresholds")
    return scored.join(thresholds, "language", "left").select(
        "doc_id",
        "language.lang",
        "n_tokens",
        exp("entropy").alias("perplexity"),
        exp(col("last_step") / _STEPS_PER_NAT).alias("threshold"),
        expr("coalesce(step <= last_step, false)").alias("kept"),
    )


def _histogram_quantiles(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute each language's quantile from a histogram whose size doesn't grow with the corpus."""
    histogram = scored.filter("step IS NOT NULL").groupBy("language", "step").count()
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("step")) / F.sum("count").over(
        language_window
    )
    upper_bins = histogram.withColumn("share", cdf).filter(col("share") >= quantile)
    return upper_bins.groupBy("language").agg(F.min("step").alias("last_step"))
