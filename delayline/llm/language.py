"""Language identification trained on the corpus, with rejection of low-confidence predictions."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import checkpoint_to_storage, uniform, with_struct_fields
from delayline.llm.subwords import (
    SUBWORD_SIZES,
    SGDConfig,
    SubwordClassifier,
    sample_subwords,
    softmax,
    train_classifier,
)
from delayline.llm.text import as_blobs, raw_bytes, rebatch, make_text_udf
from delayline.operators.joins import lookup_join

UNDETERMINED = "und"

_EXAMPLE_POSITIONS = 48
_MAX_EXAMPLES_PER_DOCUMENT = 32
_TEMPERATURES = 2 ** np.arange(-2, 4.25, 0.25)
_SCORE_BINS = 100


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its calibration parameters.

    Logits are divided by ``temperature``. A prediction is rejected if it scores below
    ``min_score``, or if less than ``min_known_share`` of the subwords were seen in training, as
    happens with an unseen script.
    """

    languages: tuple[str, ...]
    classifier: SubwordClassifier
    temperature: float = 1.0
    min_score: float = 0.5
    min_known_share: float = 0.25

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected`` for each text."""
        logits, known_share = self.classifier.logits(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        score = softmax(logits / self.temperature).max(axis=1) * is_classifiable
        class_names = pa.array([UNDETERMINED, *self.languages])
        rejected = (
            ~is_classifiable
            | (score < self.min_score)
            | (known_share < self.min_known_share)
        )
        return pa.StructArray.from_arrays(
            [
                class_names.take((logits.argmax(axis=1) + 1) * is_classifiable),
                score,
                rejected,
            ],
            ["lang_pred", "score", "rejected"],
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    calibration_share: float = 0.1,
    error_cost: float = 1.0,
    config: SGDConfig = SGDConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    The classifier is trained on at most ``max_examples`` fixed-size examples, from documents
    sampled evenly across languages. A ``calibration_share`` of the texts is held out and used in
    full to tune the temperature and the rejection threshold. ``error_cost`` is the cost of
    accepting an incorrect prediction relative to rejecting a correct one.
    """
    labelled_docs = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "lang",
        F.make_valid_utf8("text").alias("text"),
        F.xxhash64("doc_id", "text").alias("seed"),
        (uniform("text") < calibration_share).alias("calibrates"),
    )
    example_langs, examples = _examples(
        labelled_docs.filter(~F.col("calibrates")), max_examples
    )
    languages, labels = np.unique(example_langs, return_inverse=True)
    classifier = train_classifier(examples, labels, max(len(languages), 1), config)
    model = LanguageModel(
        tuple(languages), classifier, min_score=error_cost / (1 + error_cost)
    )
    is_known_lang = F.col("lang").isin(*model.languages)
    return _calibrate(
        model, labelled_docs.filter(F.col("calibrates") & is_known_lang), error_cost
    )


def _examples(
    labelled_docs: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample language labels and subword examples. Small corpora yield several per document."""
    lang_counts = checkpoint_to_storage(
        labelled_docs.groupBy("lang").count(), "languages"
    )
    lang_quota = max_examples / max(lang_counts.count(), 1)
    expected_docs = (
        lang_counts.agg(F.sum(F.least("count", F.lit(lang_quota)))).first()[0] or 1
    )
    examples_per_doc = int(
        np.clip(max_examples // expected_docs, 1, _MAX_EXAMPLES_PER_DOCUMENT)
    )
    sampled = (
        lookup_join(labelled_docs, lang_counts, ["lang"], "inner")
        .filter(uniform("seed") * F.col("count") < lang_quota)
        .mapInArrow(
            partial(_sample_examples, each=examples_per_doc),
            "lang string, seed bigint, subwords binary",
        )
        .orderBy("seed", "lang")
        .limit(max_examples // examples_per_doc)
        .toArrow()
    )
    subwords, _ = raw_bytes(sampled["subwords"].combine_chunks())
    examples = subwords.view(np.int32).reshape(
        -1, _EXAMPLE_POSITIONS * len(SUBWORD_SIZES)
    )
    return np.repeat(sampled["lang"].to_numpy(), examples_per_doc), examples


def _sample_examples(
    batches: Iterator[pa.RecordBatch], each: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        samples = sample_subwords(
            batch["text"], batch["seed"].to_numpy(), each * _EXAMPLE_POSITIONS
        )
        subwords = as_blobs(samples, np.arange(len(batch) + 1))
        yield batch.select(["lang", "seed"]).append_column("subwords", subwords)


def _calibrate(
    model: LanguageModel, held_out_docs: DataFrame, error_cost: float
) -> LanguageModel:
    """Select the temperature with minimum log loss, then the lowest threshold with maximum gain."""
    schema = "temperature bigint, bin bigint, right double, wrong double, loss double"
    stats = (
        held_out_docs.mapInArrow(
            partial(_compute_calibration_stats, model=model), schema
        )
        .groupBy("temperature", "bin")
        .agg(*(F.sum(name).alias(name) for name in ("right", "wrong", "loss")))
        .toArrow()
    )
    if not len(stats):
        return model
    temperature_index, score_bin, n_correct, n_incorrect, loss = (
        column.to_numpy() for column in stats.columns
    )
    best_index = np.bincount(temperature_index, loss).argmin()
    gain = np.bincount(
        score_bin,
        (n_correct - error_cost * n_incorrect) * (temperature_index == best_index),
        _SCORE_BINS,
    )
    threshold = np.cumsum(gain[::-1])[::-1].argmax() / _SCORE_BINS
    return replace(
        model,
        temperature=float(_TEMPERATURES[best_index]),
        min_score=max(model.min_score, threshold),
    )


def _compute_calibration_stats(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Aggregate correct and incorrect counts and log loss by temperature and score bin."""
    sums = np.zeros((3, len(_TEMPERATURES) * _SCORE_BINS))
    bin_offsets = _SCORE_BINS * np.arange(len(_TEMPERATURES))[:, None]
    for batch in rebatch(batches, "text"):
        logits, _ = model.classifier.logits(batch["text"])
        labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        probs = softmax(logits / _TEMPERATURES[:, None, None])
        bins = np.minimum(probs.max(axis=2) * _SCORE_BINS, _SCORE_BINS - 1).astype(
            np.intp
        )
        is_correct = np.broadcast_to(logits.argmax(axis=1) == labels, bins.shape)
        loss = -np.log(np.maximum(probs[:, np.arange(len(batch)), labels], 1e-12))
        for total, values in zip(sums, (is_correct, ~is_correct, loss)):
            total += np.bincount(
                (bin_offsets + bins).ravel(), values.ravel(), len(total)
            )
    non_empty_bins = np.flatnonzero(sums[0] + sums[1])
    columns = [
        *np.divmod(non_empty_bins, _SCORE_BINS),
        *np.ascontiguousarray(sums[:, non_empty_bins]),
    ]
    yield pa.record_batch(columns, ["temperature", "bin", "right", "wrong", "loss"])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score`` and a ``rejected`` flag, based only on ``text``.

    If the text is null or has no letters, or the model had no training data, the row is labelled
    ``und`` with score 0 and rejected. Other rejected rows still report the most likely language,
    with ties broken alphabetically. Other columns are preserved, and no shuffle is required.
    """
    predict_udf = make_text_udf(
        model.predict, "lang_pred string, score double, rejected boolean"
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))
