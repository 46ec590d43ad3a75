"""Tests for saving and loading classifiers. Both languages and the abusive word are synthetic."""

import random

import pytest

from rulescreen.llm.language import identify_language, train_language_model
from rulescreen.llm.quality import score_quality, train_quality_classifier
from rulescreen.llm.storage import load_classifier, save_classifier
from rulescreen.llm.toxicity import score_toxicity, train_toxicity_chain
from tests.builders import make_df
from tests.llm.corpora import collect_sorted_by_id, make_vocabulary, make_random_text

CLASSIFIERS = {
    "quality": (lambda df: train_quality_classifier(df, df), score_quality),
    "language": (train_language_model, identify_language),
    "toxicity": (
        lambda df: train_toxicity_chain(df, df, seed_words={"npy": ["zork"]}),
        score_toxicity,
    ),
}


@pytest.fixture
def labelled(spark):
    rng, rows = random.Random(0), []
    vocabularies = {
        "aa": make_vocabulary(50),
        "bb": make_vocabulary(50, ("bor", "gum", "vex")),
    }
    for doc_id in range(60):
        language = rng.choice([*vocabularies])
        is_good = doc_id % 2
        is_toxic = int(doc_id % 5 == 0)
        text = (
            make_random_text(rng, vocabularies[language], 8 + 40 * is_good)
            + " zork" * is_toxic
        )
        rows.append((doc_id, text, language, is_good, is_toxic))
    return make_df(
        spark, rows, "doc_id bigint, text string, lang string, quality int, toxic int"
    )


@pytest.mark.parametrize("kind", CLASSIFIERS)
def test_round_trip_preserves_scores_and_save_rejects_overwrite(
    spark, labelled, tmp_path, kind
):
    (train, score), path = CLASSIFIERS[kind], f"{tmp_path}/models/{kind}.json"
    model = train(labelled)
    save_classifier(spark, model, path)
    assert collect_sorted_by_id(
        score(labelled, load_classifier(spark, path))
    ) == collect_sorted_by_id(score(labelled, model))
    with pytest.raises(ValueError, match="exists already"):
        save_classifier(spark, model, path)


def test_rejects_non_classifier_files_and_objects(spark, tmp_path):
    (tmp_path / "other.json").write_text('{"class": "Path", "fields": {}}')
    with pytest.raises(ValueError, match="no classifier"):
        load_classifier(spark, f"{tmp_path}/other.json")
    with pytest.raises(TypeError, match="no part of a classifier"):
        save_classifier(spark, tmp_path, f"{tmp_path}/new.json")
