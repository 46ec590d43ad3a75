"""Queries that run each corpus operator with standard parameters on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescreen.functions.sql import typed_literal, aliased_exprs
from rulescreen.llm.bpe import Vocabulary, load_vocabulary, round_trip
from rulescreen.llm.chat import format_chats
from rulescreen.llm.decontamination import find_contamination
from rulescreen.llm.filter_audit import (
    FILTER_COLUMNS,
    audit_filter_orders,
    flag_documents,
)
from rulescreen.llm.language import identify_language, train_language_model
from rulescreen.llm.near_duplicates import near_duplicate_classes
from rulescreen.llm.neighbors import nearest_neighbors
from rulescreen.llm.ngrams import score_perplexity, train_ngram_model
from rulescreen.llm.pieces import PieceModel, encode_pieces, load_piece_model
from rulescreen.llm.quality import score_quality, train_quality_classifier
from rulescreen.llm.toxicity import SEED_WORDS, score_toxicity, train_toxicity_chain
from rulescreen.llm.url_filter import UrlRule, apply_url_rules
from rulescreen.llm.whitening import (
    fit_whitening,
    identity_error,
    usable_vectors,
    whiten,
)
from rulescreen.operators.keyed import lookup
from rulescreen.session import as_table

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
# Scale factor and zero point for quantizing embeddings to fixed point.
FIXED_POINT_SCALE = 1024
FIXED_POINT_ZERO = 100_000


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``directory``."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def load_default_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        f"{directory or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def load_default_piece_model(directory: str | None = None) -> PieceModel:
    """Load the 32,000-piece SentencePiece model from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return load_piece_model(
        f"{directory or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    tokenized = round_trip(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary(), packed=True
    )
    digests = aliased_exprs(
        ids_sha256="sha2(token_ids, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    forest = train_quality_classifier(
        documents, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    scores = aliased_exprs(score="quality_score", predicted="int(is_good)")
    return score_quality(documents, forest).select(
        "doc_id", held_out.alias("held_out"), *scores
    )


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search for the top 20 neighbors by inner product of each vector whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbors(
        vectors.where("vec_id % 20 = 0"), vectors, k=20
    ).withColumnRenamed("neighbor_id", "vec_id")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, sf_dir, "pages"), map(UrlRule.parse, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag toxic documents, with probabilities for overall toxicity and each abuse category in the labelled data."""
    documents = read_table(spark, sf_dir, "documents")
    chain = train_toxicity_chain(
        documents, read_table(spark, sf_dir, "labels"), seed_words=SEED_WORDS
    )
    category_columns = (
        f"{category}_score" for category in chain.links if category != "toxic"
    )
    return score_toxicity(documents, chain).select(
        "doc_id", "is_toxic", "toxic_score", *category_columns
    )


def rendered_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and earlier snapshots of other conversations."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(
        documents, train_language_model(documents.where(~held_out))
    )
    prediction_columns = aliased_exprs(lang_pred="language", score="language_score")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *prediction_columns, "is_ambiguous"
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the number of words covered by benchmark 10-grams and a digest of the matched item ids."""
    overlaps = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_columns = aliased_exprs(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        *item_columns,
        *aliased_exprs(contaminated="is_contaminated"),
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out a seventh of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_ngram_model(documents.where(~held_out))
    scores = aliased_exprs(
        train_tokens=f"{model.train_tokens}L",
        base_score="unigram_log10",
        score="log10_probability",
    )
    scored = score_perplexity(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        *scores,
        "perplexity",
    )


def filter_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report, per language, what each of the 120 orderings of five filters removes, and how much is good or toxic."""
    flagged = flag_documents(read_table(spark, sf_dir, "documents"), keep=["lang"])
    label_aggs = aliased_exprs(
        is_good="bool_or(quality = 1)", is_toxic="bool_or(toxic = 1)"
    )
    labelled = lookup(
        flagged,
        read_table(spark, sf_dir, "labels").groupBy("doc_id").agg(*label_aggs),
        ["doc_id"],
        "left",
    )
    return audit_filter_orders(
        labelled,
        FILTER_COLUMNS,
        "lang",
        {"good_lost": "is_good", "toxic_lost": "is_toxic"},
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten the fixed-point embeddings, returning one row per vector for each of the top eight components.

    ``deviation`` is the exact squared distance between ``n`` times the vector and the sum of all ``n`` vectors, or null
    on 64-bit overflow. Values too large for fixed point are treated as non-finite.
    """
    quantize_sql = f"if(abs(c) < 1e15, floor({FIXED_POINT_SCALE} * double(c)) + {FIXED_POINT_ZERO}, NULL)"
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", *aliased_exprs(x=f"transform(embedding, c -> {quantize_sql})")
    )
    vectors = as_table(usable_vectors(vectors, "x")[0])
    whitening = fit_whitening(vectors, components=8, vector_column="x")

    sums = (
        vectors.selectExpr("posexplode(x)")
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums, n = (
        typed_literal([total for _, total in sorted(sums)], "array<bigint>"),
        f"{whitening.count}L",
    )
    diffs_sql = f"zip_with(x, {sums}, (entry, total) -> try_subtract(try_multiply({n}, entry), total))"
    deviation = aliased_exprs(
        deviation=f"aggregate({diffs_sql}, 0L, (total, d) -> try_add(total, try_multiply(d, d)))"
    )
    coordinates = whiten(vectors, whitening, "x").select(
        "vec_id", *deviation, "whitened"
    )
    return coordinates.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        *aliased_exprs(component="pos + 1", n=n, deviation="deviation", whitened="col"),
        *aliased_exprs(
            explained=f"get({typed_literal(whitening.explained.tolist(), 'array<double>')}, pos)"
        ),
        F.lit(identity_error(vectors, whitening, "x")).alias("identity_error"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip every document through SentencePiece with EOS, returning digests of the token ids and decoded text."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = load_default_piece_model()
    tokenized = encode_pieces(documents, model, add_eos=True, with_decoded=True)
    joined_ids_sql = "array_join(CAST(token_ids AS array<string>), ' ')"
    digests = aliased_exprs(
        ids_sha256=f"sha2({joined_ids_sql}, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return tokenized.select("doc_id", "n_tokens", *digests)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
