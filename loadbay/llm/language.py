"""Language identification by lowest cross-entropy under per-language character n-gram models."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    format_string,
    isnotnull,
    least,
    length,
    lit,
    log2,
    percentile,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sqrt,
    stddev,
    struct,
    when,
    xxhash64,
)

from loadbay.concurrency import run_concurrently
from loadbay.llm.documents import with_struct_fields
from loadbay.llm.kneser_ney import CharacterModel, compute_cross_entropies, estimate
from loadbay.operators.joins import join_lookup
from loadbay.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, entropy_excess double, accepted boolean"
_LEVELS_PER_HALVING = 16
# Approximate minimum segment count and maximum segment length when splitting a language's sample.
_LEAST_PIECES, _LONGEST_PIECE = 50, 2_000
_FOLDS, _LONGEST_WORD, _STANDARD_ERRORS = 5, 20, 4
# Beyond roughly this many characters, entropy varies with topic rather than with sampling noise.
_SATURATION_LENGTH = 300


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models with their median entropies and rejection thresholds."""

    order: int
    models: dict[str, CharacterModel]
    usual_entropy: dict[str, float]
    max_excess: dict[str, float]


def train_language_models(
    labelled: DataFrame,
    *,
    order: int = 4,
    sample_chars: int = 4_000_000,
    max_languages: int = 256,
    false_rejections: float = 0.01,
) -> LanguageModels:
    """Train on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each language is trained on a deduplicated, hash-based sample of whole texts totalling about
    ``sample_chars`` characters. No n-grams are pruned, so the models, which are serialized with
    the tasks, hold at most ``order`` entries per sampled character.

    To calibrate rejection, the sample is split into segments, regardless of the number or length
    of its texts, and a fifth of them are held out from a separate model. The threshold is set so
    that a ``false_rejections`` fraction of the held-out segments exceed it, plus a margin that
    shrinks as the sample grows.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    sample = _sample_per_language(labelled, sample_chars)
    if sample.select("lang").distinct().count() > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    jobs = partial(estimate, sample, order), partial(
        _calibrate, sample, order, false_rejections
    )
    models, calibration = run_concurrently(sample.sparkSession, *jobs)
    return LanguageModels(order, models, *calibration)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each document from its full ``text`` alone.

    Returns each input row with ``lang_pred``, the language with the lowest ``cross_entropy`` in
    bits per character (ties are broken alphabetically); ``score``, its temperature-scaled softmax
    probability over all languages; ``entropy_excess``, the length-scaled excess over that
    language's median entropy; and ``accepted``, which is false if the excess is above the
    calibrated threshold, as expected for a language not seen in training.

    Null texts, texts without letters, and all texts if no models were trained are labelled ``und``
    with score 0 and are not accepted. Rows are scored independently, so duplicates get the same
    prediction and empty input gives empty output. Existing output columns are overwritten.
    """
    return with_struct_fields(docs, _predict_language(models))


def _sample_per_language(labelled: DataFrame, sample_chars: int) -> DataFrame:
    """Sample texts by hashing them into levels whose probability halves every 16 levels. Each
    language takes its rarest levels until it reaches ``sample_chars``, which works at any scale.
    """
    uniform = (shiftrightunsigned(xxhash64("text"), 12) + 0.5) / 2.0**52
    texts = labelled.where(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang", "text", floor(-log2(uniform) * _LEVELS_PER_HALVING).alias("level")
    )
    lengths = texts.select(
        "lang", "level", xxhash64("text"), length("text").alias("chars")
    )
    levels = (
        lengths.distinct().groupBy("lang", "level").agg(F.sum("chars").alias("chars"))
    )
    rarest_first = Window.partitionBy("lang").orderBy(desc("level"))
    preceding_chars = F.sum("chars").over(rarest_first) - col("chars")
    selected_levels = levels.withColumn("rarer", preceding_chars).where(
        col("rarer") < sample_chars
    )
    cutoffs = materialize(
        selected_levels.groupBy("lang").agg(F.min("level").alias("lowest"))
    )
    sampled = join_lookup(texts, cutoffs, ["lang"]).where("level >= lowest")
    return materialize(sampled.select("lang", "text").distinct())


def _split_into_folds(sample: DataFrame) -> DataFrame:
    """Split texts into segments at word boundaries; add ``fold`` and per-language ``n_pieces``."""
    lang_window = Window.partitionBy("lang")
    target_length = ceil(F.sum(length("text")).over(lang_window) / _LEAST_PIECES)
    segment_length = least(target_length, lit(_LONGEST_PIECE))
    pattern = format_string(rf"(?s).{{1,%d}}\S{{0,{_LONGEST_WORD}}}", segment_length)
    with_pattern = sample.withColumn("piece", pattern)
    segment = explode(regexp_extract_all("text", col("piece"), 0)).alias("text")
    segments = with_pattern.select("lang", segment).where(col("text").rlike(_LETTER))
    fold = (
        row_number().over(lang_window.orderBy(xxhash64("text"), "text")) - 1
    ) % _FOLDS
    return materialize(
        segments.withColumns({"fold": fold, "n_pieces": count("*").over(lang_window)})
    )


def _calibrate(sample: DataFrame, order: int, rate: float) -> tuple[dict, dict]:
    """Return each language's median entropy and rejection threshold.

    A language with a single segment is trained and evaluated on that same segment.
    """
    segments = _split_into_folds(sample)
    models = estimate(segments.where("fold > 0 OR n_pieces = 1"), order)

    @arrow_udf("entropy double, evidence double, is_best boolean")
    def score_segments(texts: pa.Array, languages: pa.Array) -> pa.Array:
        entropies, lengths = compute_cross_entropies(
            list(models.values()), order, texts
        )
        label_entropy = entropies[
            range(len(texts)), list(map(list(models).index, languages.to_pylist()))
        ]
        fields = (
            label_entropy,
            _length_confidence(lengths),
            label_entropy <= entropies.min(axis=1),
        )
        return pa.StructArray.from_arrays(fields, ["entropy", "evidence", "is_best"])

    # Drop segments that fit another language better as likely mislabelled, unless none would remain.
    lang_window = Window.partitionBy("lang")
    scored = with_struct_fields(
        segments.where("fold = 0"), score_segments("text", "lang")
    )
    filtered = scored.withColumn("any", F.max("is_best").over(lang_window)).where(
        "is_best = any"
    )
    excess = (col("entropy") - col("usual")) * col("evidence")
    with_median = filtered.withColumn("usual", F.median("entropy").over(lang_window))
    # The median is noisy with few segments, and a long text's excess would carry the full error.
    std_error = coalesce(stddev("entropy"), lit(0)) * sqrt(
        _SATURATION_LENGTH / count("*")
    )
    threshold = percentile(excess, 1 - rate) + _STANDARD_ERRORS * std_error
    stats = with_median.groupBy("lang", "usual").agg(threshold).collect()
    return {lang: median for lang, median, _ in stats}, {
        lang: limit for lang, _, limit in stats
    }


def _length_confidence(lengths: np.ndarray) -> np.ndarray:
    """Down-weight short texts, whose predictions are less certain and entropies more variable."""
    return np.sqrt(lengths * _SATURATION_LENGTH / (lengths + _SATURATION_LENGTH))


def _predict_language(models: LanguageModels) -> Column:
    languages = sorted(models.models)
    sorted_models = [models.models[lang] for lang in languages]
    median_entropies = np.array([models.usual_entropy[lang] for lang in languages])
    thresholds = np.array([models.max_excess[lang] for lang in languages])
    if not languages:
        default_prediction = UNDETERMINED, 0.0, None, None, False
        return struct(*map(lit, default_prediction)).cast(
            f"struct<{_PREDICTION_SCHEMA}>"
        )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        entropies, lengths = compute_cross_entropies(sorted_models, models.order, texts)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_blank = lengths == 0
        confidence = _length_confidence(lengths)
        odds = np.exp2((min_entropy[:, None] - entropies) * confidence[:, None])
        excess = (min_entropy - median_entropies[best_index]) * confidence
        fields = {
            "lang_pred": pa.array(
                np.where(
                    is_blank, UNDETERMINED, np.array(languages)[best_index]
                ).tolist()
            ),
            "score": pa.array(np.where(is_blank, 0.0, 1 / odds.sum(axis=1))),
            "cross_entropy": pa.array(min_entropy, mask=is_blank),
            "entropy_excess": pa.array(excess, mask=is_blank),
            "accepted": pa.array(~is_blank & (excess <= thresholds[best_index])),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return predict(when(col("text").rlike(_LETTER), col("text")))
