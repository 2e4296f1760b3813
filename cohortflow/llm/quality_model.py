"""Perplexity-based quality filtering, using a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.numeric import to_fixed_decimal
from cohortflow.llm.kneser_ney import ORDER, KneserNeyModel
from cohortflow.operators.joins import broadcast_if_small
from cohortflow.operators.statistics import exact_percentiles
from cohortflow.workspace import materialize_and_release

# At 8 bytes per id, this many are still small enough to broadcast, which avoids shuffling the texts.
_MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for the language model and its perplexity thresholds.

    One in `holdout_one_in` trusted texts is held out of training to measure the perplexity of unseen, good text. A
    language's threshold is the `quantile` of those perplexities times `tolerance`. A clean corpus therefore loses
    almost no documents, whereas a quantile of the corpus itself would always drop a fixed fraction.

    Each language's quantile is shrunk towards the global quantile, which has the weight of `prior_texts` texts. A small
    holdout set underestimates the spread, so with n held-out texts in total the tolerance is raised to the power of
    1 + 1 / n.
    """

    order: int = ORDER
    holdout_one_in: int = 5
    quantile: float = 0.95
    tolerance: float = 2.0
    prior_texts: int = 3


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `perplexity`, per-language `threshold` and `kept` flag.

    `trusted` lists the `doc_id`s of known good documents; null, duplicate and unknown ids are ignored. A null text is
    scored as empty, and a null language is treated as a separate language. A perplexity equal to the threshold is kept.
    Texts are never truncated. The threshold is null only when the holdout set is empty, in which case all rows are
    kept. Duplicate rows are preserved, empty input gives an empty result, and other columns are ignored.
    """
    return _score_documents(documents, trusted, settings).select(
        "doc_id", "lang", "perplexity", "threshold", "kept"
    )


def filter_by_perplexity(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with their columns unchanged."""
    rejected = _score_documents(documents, trusted, settings).where(~F.col("kept"))
    rejected_keys = broadcast_if_small(
        rejected.select(F.struct("doc_id", "lang", "variant").alias("key")).distinct()
    )
    keyed = documents.select(
        F.struct("doc_id", "lang", _text_hash()).alias("key"),
        F.struct("*").alias("row"),
    )
    return keyed.join(rejected_keys, "key", "left_anti").select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("variant")


def _score_documents(
    documents: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    trusted_ids = broadcast_if_small(
        trusted.select("doc_id").distinct(), _MAX_BROADCAST_IDS
    )
    texts = documents.select("doc_id", "lang", _text_hash(), "text")

    # Split on the text hash so that exact duplicates cannot leak between the training and holdout sets.
    is_held_out = F.pmod("variant", F.lit(settings.holdout_one_in)) == 0
    model = KneserNeyModel.train(
        texts.where(~is_held_out).join(trusted_ids, "doc_id", "left_semi"),
        settings.order,
    )
    scored = materialize_and_release(model.perplexities(texts))

    thresholds, global_threshold = _compute_thresholds(
        scored.where(is_held_out).join(trusted_ids, "doc_id"), settings
    )
    with_thresholds = scored.join(thresholds, _language_pool() == F.col("pool"), "left")
    with_thresholds = with_thresholds.withColumn(
        "threshold", F.coalesce("threshold", F.lit(global_threshold))
    )
    return with_thresholds.withColumn(
        "kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    )


def _language_pool() -> Column:
    return F.struct(F.lit(False).alias("is_overall"), "lang")


def _compute_thresholds(
    held_out: DataFrame, settings: QualitySettings
) -> tuple[DataFrame, float | None]:
    """Return the threshold for each language `pool`, and a global fallback for languages with no held-out texts."""
    pools = F.array(
        _language_pool(),
        F.struct(F.lit(True).alias("is_overall"), F.lit(None).alias("lang")),
    )
    pooled = held_out.select(
        F.explode(pools).alias("pool"),
        to_fixed_decimal("perplexity").alias("perplexity"),
    )
    quantiles = exact_percentiles(
        pooled, ["pool"], "perplexity", {"quantile": settings.quantile}
    )
    pool_stats = broadcast_if_small(
        quantiles.join(pooled.groupBy("pool").count(), "pool")
    )
    pool_quantile = F.col("quantile").cast("double")
    size = F.col("count")
    global_quantile, n_held_out = pool_stats.where("pool.is_overall").select(
        pool_quantile, size
    ).first() or (None, 1)
    smoothed = (
        size * pool_quantile + settings.prior_texts * F.lit(global_quantile)
    ) / (size + settings.prior_texts)
    tolerance = settings.tolerance ** (1 + 1 / n_held_out)
    return (
        pool_stats.select("pool", (smoothed * tolerance).alias("threshold")),
        global_quantile and global_quantile * tolerance,
    )
