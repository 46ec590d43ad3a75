"""Training corpus pipeline: quality filtering, language filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Filter stages preserve the input schema and train any models on their own input. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.llm.bpe import round_trip
from rulescreen.llm.decontamination import find_contamination
from rulescreen.llm.language import identify_language, train_language_model
from rulescreen.llm.near_duplicates import drop_near_duplicates
from rulescreen.llm.quality import score_quality, train_quality_classifier
from rulescreen.llm.queries import read_table, load_default_vocabulary
from rulescreen.session import as_table, noting_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents. Without training labels, only null and blank texts are dropped."""
    classifier = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(_nest_original_row(docs), classifier)
        .where("is_good")
        .select("original.*")
    )


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, match no trained language, or match two about equally well.

    All trained languages are accepted. If no document has a language label, the input is returned unchanged.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    return (
        identify_language(_nest_original_row(docs), model)
        .where("NOT is_ambiguous")
        .select("original.*")
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster of exact and near duplicates.

    Texts without words form one cluster, and rows with a null id are dropped. Ties on id keep the smallest text.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    flagged_df = find_contamination(
        _nest_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where("NOT is_contaminated").select("original.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Null text is treated as empty and yields no tokens. Input columns with these names are overwritten, and any
    ``decoded`` column is dropped.
    """
    tokenized_df = round_trip(docs, load_default_vocabulary())
    return tokenized_df.withColumn(
        "round_trips", F.expr("decoded = coalesce(text, '')")
    ).drop("text", "decoded")


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized in the shared directory, then its upstream intermediate tables are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    with noting_steps(spark) as steps:
        for _, stage in PIPELINE_STAGES:
            docs = as_table(stage(spark, docs, sf_dir))
            steps.free(keep_latest=True)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in an ``original`` struct so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("original"))
