"""Group exact and near duplicates into equivalence classes and keep one document per class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescreen.functions.sql import aliased_exprs
from rulescreen.llm.crowds import salted_join
from rulescreen.llm.near_duplicates.linking import find_duplicate_components
from rulescreen.llm.near_duplicates.similarity import Similarity
from rulescreen.llm.tasks import (
    broadcast_if_small,
    sanitize_utf8,
    with_computed_columns,
)
from rulescreen.session import as_table


def near_duplicate_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document id with its ``class_id``, the smallest id in its near-duplicate connected component.

    ``is_duplicate`` is true for all but that smallest id. Exact duplicates are collapsed before the search, and only
    texts that share a bucket are shuffled. A text shorter than one shingle only matches exact duplicates. Null, empty
    and blank texts are duplicates of each other. Rows with a null id are dropped. Rows that share an id are treated as
    one document and get the smallest class id among their texts.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    ).dropna(subset="id")
    with_sketches_df = with_computed_columns(
        texts_df,
        [F.col("text")],
        similarity.sketch,
        "digest binary, buckets array<long>",
    )
    sketches_df = as_table(with_sketches_df.drop("text"))
    digest_aggs = aliased_exprs(
        id="min(id)", size="count(*)", buckets="any_value(buckets)"
    )
    canonical_df = as_table(sketches_df.groupBy("digest").agg(*digest_aggs))
    components_df = find_duplicate_components(
        canonical_df.select("id", *aliased_exprs(bucket="explode(buckets)")),
        texts_df,
        similarity,
    )

    labelled_df = canonical_df.select("digest", "size", *aliased_exprs(node="id")).join(
        broadcast_if_small(components_df), "node", "left"
    )
    duplicate_labels_df = labelled_df.where("size > 1 OR component < node").select(
        "digest", *aliased_exprs(label="coalesce(component, node)")
    )
    members_df = salted_join(
        sketches_df.select("id", "digest"),
        as_table(duplicate_labels_df),
        "digest",
        canonical_df,
        "left",
    )
    classes_df = members_df.groupBy("id").agg(
        *aliased_exprs(class_id="min(coalesce(label, id))")
    )
    return classes_df.select(
        F.col("id").alias(id_column),
        "class_id",
        *aliased_exprs(is_duplicate="id <> class_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each class, with all its columns. Rows with a null id are dropped.

    If several rows share that id, ties are broken by the smallest text, then by the smallest JSON representation.
    Empty input gives empty output.
    """
    classes_df = near_duplicate_classes(documents, similarity, id_column, text_column)
    duplicates_df = as_table(classes_df.where("is_duplicate").select(id_column))
    deduplicated_df = documents.dropna(subset=id_column).join(
        broadcast_if_small(duplicates_df), id_column, "left_anti"
    )
    repeated_ids_df = as_table(
        documents.groupBy(id_column).count().where("count > 1").select(id_column)
    )
    if not repeated_ids_df.isEmpty():
        repeated_ids_df = broadcast_if_small(repeated_ids_df)
        tied_rows_df = deduplicated_df.join(
            repeated_ids_df, id_column, "left_semi"
        ).select(F.struct("*").alias("row"))
        row = F.col("row")
        min_row = F.min_by(row, F.struct(row[text_column], F.to_json(row)))
        unique_rows_df = (
            tied_rows_df.groupBy(row[id_column].alias("id"))
            .agg(min_row.alias("row"))
            .select("row.*")
        )
        deduplicated_df = deduplicated_df.join(
            repeated_ids_df, id_column, "left_anti"
        ).union(unique_rows_df)
    return deduplicated_df.to(documents.schema.toNullable())
