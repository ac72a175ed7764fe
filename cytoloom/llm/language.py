"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting over linear SVMs trained on hashed byte trigrams. A classifier for two closely
related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from cytoloom.llm.frames import stored, sample_training_texts
from cytoloom.llm.optimize import minimize
from cytoloom.llm.words import split_batches, text_slices, encode_utf8
from cytoloom.workspace import create_small_dataframe, choose_partition_count

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 13
# At 32 KB per classifier, this caps the model sent to the executors at 128 MB.
_MAX_CLASSIFIERS = 4096
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


class OneVsOneClassifier(NamedTuple):
    """Classifier over ``names`` with one ``weights`` column per class pair; a positive margin favours the first."""

    names: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class and a confidence based on that class's minimum margin.

        Ties are broken by margin, then by the order of ``names``.
        """
        margins = features @ self.weights
        votes = np.zeros((len(self.names), len(features)))
        min_margins = np.full_like(votes, np.inf)
        for (first, second), margin in zip(
            combinations(range(len(self.names)), 2), margins.T
        ):
            for class_index, class_margin in ((first, margin), (second, -margin)):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = (1 + np.tanh(2 * min_margins)) / 2
        best_indices = np.argmax(2 * votes + confidence, axis=0)
        return (
            np.array(self.names, object)[best_indices],
            confidence[best_indices, np.arange(len(features))],
        )


class LanguageModel(NamedTuple):
    """Hierarchical model with a family classifier (``families``) and per-family language classifiers (``members``)."""

    families: OneVsOneClassifier
    members: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return ``lang_pred``, ``score`` and ``family`` for each text."""
        languages, families = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            features = trigram_features(texts)
            has_letters = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            families[has_letters], scores[has_letters] = self.families.decide(
                features[has_letters]
            )
            for family in set(families[has_letters]):
                family_mask = has_letters & (families == family)
                languages[family_mask], confidence = self.members[family].decide(
                    features[family_mask]
                )
                scores[family_mask] *= confidence
        return {
            "lang_pred": pa.array(languages),
            "score": pa.array(scores),
            "family": pa.array(families),
        }


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_documents: int = 1000,
    max_bytes: int = 4_000_000,
) -> LanguageModel:
    """Train a model on at most ``max_documents`` untruncated texts and ``max_bytes`` bytes per ``lang``.

    Rows with a null id, a null language or no text are ignored. Each pairwise classifier is fitted in its own task.
    Raises ``ValueError`` for more than 256 languages or more than 4,096 pairwise classifiers.
    """
    spark = docs.sparkSession
    labels = docs.select("doc_id", col("lang").alias("label")).dropna()
    sample = stored(sample_training_texts(docs, labels, max_documents, max_bytes))

    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    members = {}
    for language in sorted(
        row.label for row in sample.select("label").distinct().collect()
    ):
        members.setdefault(family_by_language.get(language, language), []).append(
            language
        )
    class_maps = [
        members,
        *({code: [code] for code in codes} for codes in members.values()),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]
    if len(class_pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            "These languages need too many machines. Group more of them into families."
        )

    assignments = [
        (pair_id, language, sign, max(max_documents // len(class_languages), 1))
        for pair_id, pair in enumerate(class_pairs)
        for class_languages, sign in zip(pair, (1, -1))
        for language in class_languages
    ]
    assignments = create_small_dataframe(
        spark, assignments, "contest int, label string, sign int, quota int"
    )
    training_rows = sample.join(broadcast(assignments), "label").filter("rank <= quota")
    training_rows = training_rows.repartition(
        choose_partition_count(spark, len(class_pairs)), "contest"
    ).groupBy("contest")
    fitted_svms = iter(
        sorted(
            training_rows.applyInArrow(
                _fit_linear_svm, "contest int, weights binary"
            ).collect()
        )
    )

    def build_classifier(names: list[str]) -> OneVsOneClassifier:
        weights = b"".join(next(fitted_svms).weights for _ in combinations(names, 2))
        return OneVsOneClassifier(
            names, np.frombuffer(weights, np.float32).reshape(-1, 1 << _FEATURE_BITS).T
        )

    family_classifier, *language_classifiers = [
        build_classifier(list(class_map)) for class_map in class_maps
    ]
    return LanguageModel(family_classifier, dict(zip(members, language_classifiers)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``family`` per row, using only its full ``text``.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the model was trained
    on no languages. Ids may be null or duplicated, other columns are ignored, and empty input gives empty output.
    """

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.predict(batch["text"])}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double, family string"
    )


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of the relative frequencies of its hashed byte trigrams."""
    features = np.empty((len(texts), 1 << _FEATURE_BITS), np.float32)
    for row, text in zip(features, encode_utf8(texts)):
        letters = b" " + text.translate(_LETTERS_ONLY) + b"   "
        trigrams = np.ndarray(len(letters) - 3, "<u4", letters, strides=1) & 0xFFFFFF
        # Digits and symbols become spaces. The all-space trigram hashes to column 0, which is not counted.
        row[:] = np.bincount(
            (trigrams ^ 0x202020) * 0x9E3779B1 >> (32 - _FEATURE_BITS),
            minlength=len(row),
        )
        row[0] = 0
        np.sqrt(row / max(row.sum(), 1), out=row)
    return features


def _fit_linear_svm(rows: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss and balanced class weights."""
    rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
    texts = rows["text"].combine_chunks()
    signs = rows["sign"].to_numpy()
    features = np.empty((len(texts), 1 << _FEATURE_BITS), np.float32)
    for batch_slice in text_slices(texts):
        features[batch_slice] = (
            trigram_features(texts[batch_slice]) * signs[batch_slice, None]
        )
    costs = len(signs) / np.where(signs > 0, np.sum(signs > 0), np.sum(signs < 0))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - features @ weights.astype(np.float32), 0)
        return (weights @ weights + costs @ slack**2) / 2, weights - (
            costs * slack
        ).astype(np.float32) @ features

    weights = minimize(objective, np.zeros(features.shape[1]))
    return pa.table(
        {
            "contest": rows["contest"][:1],
            "weights": [weights.astype(np.float32).tobytes()],
        }
    )
