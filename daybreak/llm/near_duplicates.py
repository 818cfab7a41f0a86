"""Near-duplicate document detection using MinHash with tensored banding and exact verification.

Each document is represented by its set of distinct word shingles, with A-Z lowercased. A document with fewer words than
the shingle width forms a single shingle. Two documents are linked if the Jaccard similarity of their sets meets the
threshold, and duplicate groups are the connected components of the resulting graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct
from daybreak.llm.columns import (
    text_digest,
    has_words,
    unused_column_name,
    with_struct_fields,
)
from daybreak.llm.linking import similarity_classes
from daybreak.llm.minhash import TensoredBanding
from daybreak.operators.partitioning import salted_aggregate_join


def find_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` for each row of `docs`.

    A text that is null or has no words matches nothing. Duplicate rows get the same result. A row with a null id is
    only kept if no row in its group has an id. Other columns are ignored.
    """
    clusters = similarity_classes(docs, TensoredBanding(width, threshold))
    joined = salted_aggregate_join(
        docs.select("doc_id", text_digest().alias("digest")),
        clusters,
        ["digest"],
        "doc_id",
    )
    component = F.when(F.col("n_shingles") > 0, F.col("first_doc")).otherwise(
        F.col("doc_id")
    )
    labeled = with_struct_fields(
        joined,
        make_struct(component_id=component, kept=component.eqNullSafe(F.col("doc_id"))),
    )
    return labeled.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as `kept`, unchanged and deduplicated on id and text."""
    key_col = unused_column_name(docs, "key")
    is_canonical_col = unused_column_name(docs, "leads")
    clusters = similarity_classes(docs, TensoredBanding(width, threshold))
    canonical_keys = clusters.select(
        make_struct(id=F.col("first_doc"), digest=F.col("digest")).alias(key_col),
        F.lit(True).alias(is_canonical_col),
    )
    deduplicated = docs.withColumn(
        key_col, make_struct(id=F.col("doc_id"), digest=text_digest())
    ).dropDuplicates([key_col])
    return (
        deduplicated.join(canonical_keys, key_col, "left")
        .filter(F.col(is_canonical_col) | ~has_words())
        .drop(key_col, is_canonical_col)
    )
