"""Save and load trained classifiers so that many scoring jobs can reuse one training run.

Each classifier is stored as a single JSON file on any file system accessible to Spark. Unlike a pickle, it cannot
execute code when loaded.
"""

import base64
import io
import json

import numpy as np
from pyspark.sql import SparkSession

from rulescreen.llm.language import LanguageModel
from rulescreen.llm.quality.boosting import Forest
from rulescreen.llm.toxicity.chain import Chain, Link
from rulescreen.llm.whitening import Whitening
from rulescreen.sources.folders import exists, create_file_atomically, read_small_file

Classifier = Forest | LanguageModel | Chain | Whitening

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls for cls in (Forest, LanguageModel, Chain, Link, Whitening)
}


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Atomically write a quality, language or toxicity classifier, or a whitening transform, to a new file."""
    if exists(spark, path):
        raise ValueError(f"{path} exists already.")
    create_file_atomically(spark, path, json.dumps(classifier, default=_described))


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier. It produces exactly the same scores as the original."""
    classifier = json.loads(read_small_file(spark, path), object_hook=_restored)
    if not isinstance(classifier, Classifier):
        raise ValueError(f"{path} holds no classifier.")
    return classifier


def _described(part: object) -> dict:
    if isinstance(part, np.ndarray):
        np.save(buffer := io.BytesIO(), part, allow_pickle=False)
        return {"npy": base64.b64encode(buffer.getvalue()).decode()}
    if type(part) not in _SERIALIZABLE_CLASSES.values():
        raise TypeError(f"A {type(part).__name__} is no part of a classifier.")
    return {"class": type(part).__name__, "fields": vars(part)}


def _restored(described: dict) -> object:
    match described:
        case {"npy": str(content)}:
            return np.load(io.BytesIO(base64.b64decode(content)), allow_pickle=False)
        case {"class": str(name), "fields": fields} if name in _SERIALIZABLE_CLASSES:
            return _SERIALIZABLE_CLASSES[name](**fields)
    return described
