"""Check held-out language identification accuracy on closely related synthetic languages."""

import random
from collections import Counter

import pytest

from cytoloom.llm.frames import sample_training_texts
from cytoloom.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
)

SYLLABLES = {
    "da": "en et for til sk ing de øj æg",
    "no": "en et for til sk ing de øy kk",
    "sv": "en et for til sk ing de öj ck",
    "es": "la de que con ar os es ción ll",
    "pt": "la de que con ar os es ção lh",
    "zz": "ка ло ми ну пе",
}
LANGUAGE_FAMILIES = {
    "da": "germanic",
    "no": "germanic",
    "sv": "germanic",
    "es": "romance",
    "pt": "romance",
    "zz": "zz",
}


def make_language_rows(seed: int):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 1, 1, 1, 1, 1], k=1200)
    return [
        (doc_id, generate_text(rng, rng.randint(30, 90), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "text", "xx"),
        (-1, None, "yy"),
        (-2, "text", None),
        *make_language_rows(0)[:9],
    ]
    return fit_language_model(documents(spark, make_language_rows(0) + edge_case_rows))


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    classifier_counts = {
        family: ensemble.weights.shape[1] for family, ensemble in model.members.items()
    }
    assert classifier_counts == {"germanic": 3, "romance": 1, "zz": 0}
    rows = make_language_rows(1)
    predictions = (
        identify_languages(documents(spark, [(*row[:2], "xx") for row in rows]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.family for row in predictions] == [
        LANGUAGE_FAMILIES[row[2]] for row in rows
    ]
    assert sum(
        row.lang_pred == expected[2] for row, expected in zip(predictions, rows)
    ) > 0.99 * len(rows)
    assert all(0 < row.score <= 1 for row in predictions)


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(2)
    text = (
        generate_text(rng, 20_000, SYLLABLES["es"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["sv"])
    )
    assert (
        identify_languages(documents(spark, [(0, text)]), model).first().lang_pred
        == "sv"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {None: "øy"}
    predictions = collect_multiset(
        identify_languages(documents(spark, [*texts.items()] * 2, 22), model)
    )
    assert list(predictions.values()) == [2] * len(texts)
    for doc_id, language, score, _ in predictions:
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, texts[doc_id] or "")))
        )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(0, "one", "en")], ("en", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(documents(spark, rows))
    assert (
        identify_languages(documents(spark, [(0, "some text")]), model).first()[1:3]
        == expected
    )


def test_training_sample_respects_limits_and_is_partition_invariant(spark):
    rows = [
        (doc_id, "x" * (10 if doc_id % 2 else 100), "ab"[doc_id % 2])
        for doc_id in range(500)
    ]

    def collect_sample(partitions):
        docs = documents(spark, rows, partitions)
        return collect_multiset(
            sample_training_texts(
                docs, docs.selectExpr("doc_id", "lang AS label"), 50, 1000
            ),
            "label",
            "doc_id",
        )

    assert Counter(label for label, _ in collect_sample(1)) == {
        "a": 10,
        "b": 50,
    } and collect_sample(1) == collect_sample(4)
