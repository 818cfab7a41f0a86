"""Deterministic, size-limited sampling of labelled documents for training classifiers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.llm.columns import uniform, text_or_empty
from daybreak.operators.partitioning import top_n_per_group

MAX_LABELS = 256


def sample_examples(
    docs: DataFrame, labels: DataFrame, sample_size: int, per_label: bool = False
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `sample_size` labelled documents, in total or per label.

    `labels` must have `doc_id` and `label`; rows with a null in either are ignored. Sampling depends only on the ids,
    and only the sampled texts are shuffled. Duplicate ids are deduplicated by taking the minimum label and text.
    """
    labelled = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    label_counts = dict(
        labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    # Prefilter with a safety margin so that only about `sample_size` rows need to be ranked.
    oversample_size = sample_size + 6 * math.sqrt(sample_size) + 20
    population_sizes = {
        label: count if per_label else sum(label_counts.values())
        for label, count in label_counts.items()
    }
    threshold = F.coalesce(
        *(
            F.when(F.col("label") == label, oversample_size / population_size)
            for label, population_size in population_sizes.items()
        ),
        F.lit(0.0),
    )
    candidates = labelled.withColumn("draw", uniform("doc_id")).filter(
        F.col("draw") < threshold
    )
    sort_keys = ["draw", "doc_id"]
    sampled = (
        top_n_per_group(candidates, ["label"], sort_keys, sample_size)
        if per_label
        else candidates.orderBy(*sort_keys).limit(sample_size)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
