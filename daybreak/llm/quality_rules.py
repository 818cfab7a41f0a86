"""Quality rules: fixed thresholds on length and repetition, followed by robust multivariate outlier detection.

Text statistics vary by language and source, so each (language, source) group gets its own minimum covariance determinant
estimate. Low-quality documents do not inflate this estimate and are detected by their Mahalanobis distance from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybreak.functions.values import bind_once, make_struct
from daybreak.llm.columns import WORD_PATTERN, text_or_empty, split_words
from daybreak.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from daybreak.operators.partitioning import lookup_join
from daybreak.sources.storage import TempTableStore, materialize

REPEAT_WINDOW_WORDS = 3


def evaluate_document_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    false_alarms: float = 1e-6,
    min_group_size: int = 50,
) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, the `text_statistics` and the quality check results for each row of `docs`.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. Every other text is
    used to fit the models, gets a Mahalanobis `distance` from its group's model, and is `kept` unless the p-value of
    that distance under a normal distribution is below `false_alarms` (the false positive rate). `support` is the
    fraction of a group, its most typical rows, on which the estimate is based.

    A (language, source) group with fewer than `min_group_size` such texts falls back to the language's model, then to
    the corpus-wide model. If the corpus is also too small, the distance is null and only the fixed thresholds apply.
    A null language or source forms its own group. Ids do not affect the result, rows are not deduplicated, and other
    columns are ignored.
    """
    if min_words < 1 or not 0.5 <= support < 1 or not 0 < false_alarms < 1:
        raise ValueError(
            "min_words must be positive, support in [0.5, 1) and false_alarms in (0, 1)"
        )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    stats_df = docs.select(
        "doc_id", "lang", "source", F.inline(F.array(text_statistics()))
    )
    flagged_df = materialize(
        stats_df.withColumn("base_failed", base_failed), "text-statistics"
    )
    features = _normalized_statistics()
    features_df = flagged_df.withColumns(
        {
            "point": F.when(~F.col("base_failed"), F.array(*features)),
            "group": _scope_key(2),
        }
    )
    models_df = _fit_group_models(
        features_df.filter(~F.col("base_failed")),
        len(features),
        support,
        min_group_size,
    )
    scored_df = lookup_join(features_df, models_df, "group", "doc_id", "left")
    scored_df = scored_df.withColumn(
        "distance", F.sqrt(squared_mahalanobis(len(features)))
    )
    is_outlier = (
        F.col("distance") > chi_square_quantile(1 - false_alarms, len(features)) ** 0.5
    )
    passes_checks = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    return scored_df.select(
        *flagged_df.columns, "distance", passes_checks.alias("kept")
    )


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of word, character and line counts for the text.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, and `n_marks` all punctuation and
    symbols. `n_lines` counts lines containing a word, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by any word trigram that occurs more than once.
    """
    text = text_or_empty(text)

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_marks": count_matches(r"[\p{P}\p{S}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in fields.items()}
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n) with no shuffle."""

    def build_ngram(start: Column) -> Column:
        return make_struct(
            phrase=F.concat_ws(
                " ", *(words[start + i] for i in range(REPEAT_WINDOW_WORDS))
            ),
            start=start,
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_phrase = F.get(sorted_ngrams, i - 1)["phrase"]
            next_phrase = F.get(sorted_ngrams, i + 1)["phrase"]
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW_WORDS), build_ngram
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW_WORDS,
        bind_once(
            bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)


def _normalized_statistics() -> list[Column]:
    """Transform the statistics to be approximately normal, and scale each by a deviation that is always acceptable."""

    def arcsine_sqrt(numerator_col: str, denominator_col: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator_col) / F.col(denominator_col)))

    return [
        F.log(F.col("word_chars") / F.col("n_words")) / 0.08,
        arcsine_sqrt("n_symbols", "word_chars") / 0.04,
        arcsine_sqrt("n_marks", "word_chars") / 0.05,
        arcsine_sqrt("n_capitals", "word_chars") / 0.06,
        arcsine_sqrt("n_dup_lines", "n_lines") / 0.15,
        arcsine_sqrt("n_repeat_words", "n_words") / 0.15,
    ]


def _scope_key(depth: int) -> Column:
    """Return the grouping key for the whole corpus (depth 0), a row's language (1), or its language and source (2)."""
    return F.to_json(
        F.slice(
            F.array(F.col("lang").cast("string"), F.col("source").cast("string")),
            1,
            depth,
        )
    )


def _fit_group_models(
    features_df: DataFrame, dimensions: int, support: float, min_group_size: int
) -> DataFrame:
    """Fit a model per scope and return, for each `group`, the most specific one with at least `min_group_size` rows."""
    scoped_df = features_df.select(
        "group",
        "point",
        F.posexplode(F.array(*map(_scope_key, range(3)))).alias("depth", "scope"),
    )
    with TempTableStore(features_df.sparkSession, "outliers") as temp_store:
        points_df = temp_store.keep(scoped_df)
        models_df = temp_store.keep(
            fit_robust_covariance(
                points_df.select("scope", "point"),
                dimensions,
                support,
                min_group_size,
                temp_store,
            )
        )
        candidates_df = lookup_join(
            points_df.select("group", "depth", "scope").distinct(),
            models_df,
            "scope",
            "group",
        )
        group_models_df = candidates_df.groupBy("group").agg(
            F.max_by(F.struct("centre", "precision"), "depth").alias("model")
        )
        return materialize(group_models_df.select("group", "model.*"), "outlier-models")
