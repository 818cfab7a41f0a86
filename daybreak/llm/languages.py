"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) on hashed character n-grams. A classifier
that only has to separate two related languages can concentrate its weights on the few features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import make_struct
from daybreak.llm.batches import (
    to_utf8_bytes,
    map_texts,
    list_array_to_matrix,
    counts_to_offsets,
    sqrt_term_frequencies,
    matrix_to_list_array,
)
from daybreak.llm.columns import uniform, with_struct_fields
from daybreak.llm.sampling import sample_examples
from daybreak.operators.partitioning import top_n_per_group, repartition_for_compute
from daybreak.sources.storage import TempTableStore

UNDETERMINED_LANGUAGE = "und"
# ISO 639-1 codes of closely related languages. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}
FEATURE_BITS = 11
NUM_FEATURES = 1 << FEATURE_BITS
# N-gram sizes are measured in UTF-8 bytes.
NGRAM_SIZES = (2, 3, 4)
# The SVM's C parameter: the cost of a margin violation relative to the squared L2 norm of the weights.
SVM_PENALTY = 4.0
# Slope of the sigmoid that maps a margin to a confidence; a margin of 1 maps to 0.98.
SIGMOID_SLOPE = 4.0
ROOT_NODE = ""


@dataclass(frozen=True)
class LanguageIdentifier:
    """A hierarchical classifier with languages by family in `members` and SVM weights in `machines`.

    Weights are keyed by hierarchy node and class pair. The node is a family name, or `ROOT_NODE` for the classifiers
    that separate families. A positive margin predicts the first class of the pair.
    """

    members: dict[str, list[str]]
    machines: dict[tuple[str, str, str], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 1500,
        families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    ) -> Self:
        """Train on `text` and `lang`, using at most `max_examples` documents per language and per class of each SVM.

        Rows with a null ID, a null language or no letters are ignored. Each SVM is trained in its own task.
        """
        spark = docs.sparkSession
        sample = sample_examples(
            docs,
            docs.select("doc_id", F.col("lang").alias("label")),
            max_examples,
            True,
        )
        features = map_texts(
            spark,
            lambda texts: matrix_to_list_array(_extract_ngram_features(texts)),
            "array<float>",
        ).alias("features")
        with TempTableStore(spark, "languages") as temp_tables:
            examples = temp_tables.keep(
                sample.filter(F.col("text").rlike(r"\p{L}")).select(
                    "doc_id", "label", features
                )
            )
            family_by_language = {
                language: family
                for family, languages in families.items()
                for language in languages
            }
            languages_by_family: dict[str, list[str]] = {}
            for (language,) in sorted(examples.select("label").distinct().collect()):
                languages_by_family.setdefault(
                    family_by_language.get(language, f"({language})"), []
                ).append(language)
            svm_rows = (
                _train_pairwise_svms(examples, languages_by_family, max_examples)
                if languages_by_family
                else []
            )
        return cls(
            languages_by_family,
            {
                (row.contest, row.one, row.other): np.array(row.weights)
                for row in svm_rows
            },
        )

    def with_languages(self, docs: DataFrame) -> DataFrame:
        """Add `family`, `lang_pred` and a `score` from 0 to 1, based only on the text.

        The score is the product, over both stages, of the predicted class's lowest pairwise confidence. Text that is
        null or has no letters is labelled "und" with score 0, as is all text if the model had no training examples.
        Tied votes are broken by higher confidence, then by name order.
        """
        spark = docs.sparkSession
        result_type = "family string, lang_pred string, score double"
        broadcast_model = spark.sparkContext.broadcast(vars(self))
        predictions = map_texts(
            spark,
            lambda texts: LanguageIdentifier(**broadcast_model.value).predict(texts),
            result_type,
        )
        return with_struct_fields(docs, predictions)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the family, language and score for each text in a batch."""
        families = np.full(len(texts), None, object)
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        if self.members and valid_indices.size:
            features = _extract_ngram_features(texts.take(valid_indices))
            families[valid_indices], scores[valid_indices] = self._tournament(
                ROOT_NODE, sorted(self.members), features
            )
            for family, family_languages in self.members.items():
                in_family = families[valid_indices] == family
                languages[valid_indices[in_family]], confidence = self._tournament(
                    family, family_languages, features[in_family]
                )
                scores[valid_indices[in_family]] *= confidence
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores.round(6)),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang_pred", "score"])

    def _tournament(
        self, node: str, classes: list[str], features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = features.astype(np.float64)
        votes = np.zeros((len(classes), len(features)))
        confidence = np.ones((len(classes), len(features)))
        for (i, positive_class), (j, negative_class) in combinations(
            enumerate(classes), 2
        ):
            weights = self.machines[node, positive_class, negative_class]
            positive_prob = (
                0.5
                + np.tanh(SIGMOID_SLOPE / 2 * (features @ weights[:-1] + weights[-1]))
                / 2
            )
            for class_index, prob in ((i, positive_prob), (j, 1 - positive_prob)):
                votes[class_index] += prob >= 0.5
                confidence[class_index] = np.minimum(confidence[class_index], prob)
        predicted_indices = np.argmax(votes + confidence / 2, axis=0)
        return (
            np.array(classes, object)[predicted_indices],
            confidence[predicted_indices, np.arange(len(features))],
        )


def _train_pairwise_svms(
    examples: DataFrame, languages_by_family: dict[str, list[str]], max_examples: int
) -> list:
    """Train an SVM for each pair of families and each pair of languages within a family. Return a weights row per SVM."""

    def train_pair(pair_examples: pa.Table) -> pa.Table:
        pair_examples = pair_examples.sort_by("doc_id")
        labels = np.where(
            pc.equal(pair_examples["side"], pair_examples["one"]).to_numpy(), 1.0, -1.0
        )
        weights = fit_linear_svm(
            list_array_to_matrix(pair_examples["features"], NUM_FEATURES), labels
        )
        return (
            pair_examples.select(["contest", "one", "other"])
            .slice(0, 1)
            .append_column("weights", matrix_to_list_array(weights[None]))
        )

    node_assignments = [
        F.when(
            F.col("label").isin(languages),
            F.array(
                make_struct(
                    contest=ROOT_NODE, side=family, rivals=sorted(languages_by_family)
                ),
                make_struct(contest=family, side=F.col("label"), rivals=languages),
            ),
        )
        for family, languages in languages_by_family.items()
    ]
    # Sample each family's examples round-robin across its languages so that rare languages stay represented.
    ranked = top_n_per_group(
        examples.select("doc_id", "label"),
        ["label"],
        [uniform("doc_id")],
        max_examples,
        "turn",
    )
    node_examples = ranked.select("*", F.inline(F.coalesce(*node_assignments)))
    class_samples = top_n_per_group(
        node_examples, ["contest", "side"], ["turn", "label"], max_examples
    )
    paired = class_samples.withColumn(
        "rival", F.explode(F.array_except("rivals", F.array("side")))
    )
    canonical_pairs = paired.withColumns(
        {"one": F.least("side", "rival"), "other": F.greatest("side", "rival")}
    )
    pair_key = ["contest", "one", "other"]
    training_df = canonical_pairs.select(*pair_key, "side", "doc_id").join(
        examples.drop("label"), "doc_id"
    )
    result_type = "contest string, one string, other string, weights array<double>"
    return (
        repartition_for_compute(training_df, *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(train_pair, result_type)
        .collect()
    )


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, tolerance: float = 0.01
) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss on +1/-1 labels. Return the weights followed by the bias.

    Uses dual coordinate descent (Hsieh et al., 2008), iterating until no projected gradient exceeds `tolerance`.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    ridge = class_sizes / (SVM_PENALTY * len(labels))
    hessian_diag = np.einsum("ij,ij->i", features, features) + 1 + ridge
    duals = np.zeros(len(labels))
    weights = np.zeros(features.shape[1])
    bias = 0.0
    rng = np.random.default_rng(0)
    max_gradient = np.inf
    while max_gradient > tolerance:
        max_gradient = 0.0
        for i in rng.permutation(len(labels)):
            gradient = (
                labels[i] * (features[i] @ weights + bias) - 1 + ridge[i] * duals[i]
            )
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / hessian_diag[i], -duals[i])
                duals[i] += step
                weights += step * labels[i] * features[i]
                bias += step * labels[i]
                max_gradient = max(max_gradient, abs(gradient))
    return np.append(weights, bias)


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector of hashed byte n-grams for each text, after lowercasing and left-padding it with spaces."""
    data, lengths = to_utf8_bytes(pc.utf8_lower(texts))
    starts = counts_to_offsets(lengths)[:-1]
    data = np.maximum(data, ord(" ")).astype(np.uint32)
    ngrams = data
    lagged_bytes = data
    frequencies = np.zeros((len(texts), NUM_FEATURES), np.float32)
    for ngram_size in range(2, max(NGRAM_SIZES) + 1):
        lagged_bytes = np.roll(lagged_bytes, 1)
        lagged_bytes[starts[lengths > 0]] = ord(" ")
        ngrams = ngrams << 8 | lagged_bytes
        if ngram_size in NGRAM_SIZES:
            # Fibonacci hashing: multiplying by 2^32 / golden ratio spreads the n-grams evenly over the high bits.
            frequencies += (
                sqrt_term_frequencies(
                    ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS),
                    lengths,
                    NUM_FEATURES,
                )
                ** 2
            )
    return np.sqrt(frequencies / len(NGRAM_SIZES))
