"""Multi-label toxicity classification with a classifier chain of logistic regressions.

Each classifier uses a document's terms and the probabilities of all preceding categories as features.
Training uses out-of-fold probabilities, with the document excluded from both feature selection and
fitting, so later classifiers learn how reliable they are on unseen text. The same probabilities are used
to tune each category's threshold. Spark draws a bounded sample of the labelled texts and counts their
terms, each fold's model is fitted in its own task, and scoring takes a single pass over all documents.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycast.functions.arrays import from_matrix, to_matrix
from tallycast.llm.arrays import from_lists, offsets_to_row_indices, to_lists
from tallycast.llm.frames import make_arrow_udf, checkpoint_and_clean_shuffle
from tallycast.llm.logistic import FeatureBatch, LogisticModel
from tallycast.llm.texts import TextBatch, byte_class, make_text_udf

LETTERS = byte_class(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
SYMBOLS = byte_class(string.punctuation.encode())
# The Latin-1, general and CJK punctuation blocks, whose bytes would otherwise count as letters.
UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Feature selection threshold for a term's association with a category. One term in 100,000 reaches it by chance.
MIN_LOG_LIKELIHOOD_RATIO = 9.0


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. `max_rows` caps the labelled sample size and `max_terms` caps the terms per category."""

    max_rows: int = 60_000
    max_terms: int = 2_000
    folds: int = 3
    penalty: float = 1e-5
    iterations: int = 100


def _term_hashes(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's lowercased words and symbol runs. Symbol runs help detect spam and obfuscated profanity."""
    normalized = TextBatch(
        pc.replace_substring_regex(pc.utf8_lower(batch.texts), UNICODE_PUNCTUATION, " ")
    )
    words = normalized.runs(LETTERS)
    symbols = normalized.runs(SYMBOLS)
    hashes = np.insert(
        words.hashes(),
        words.bounds[offsets_to_row_indices(symbols.bounds)],
        symbols.hashes(),
    )
    return hashes.view(np.int64), words.bounds + symbols.bounds


@dataclass(frozen=True)
class CategoryClassifier:
    category: str
    model: LogisticModel
    threshold: float


@dataclass(frozen=True)
class ToxicityChain:
    links: Sequence[CategoryClassifier]

    def _probabilities(self) -> Column:
        def predict(batch: TextBatch) -> pa.Array:
            terms = _term_hashes(batch)
            scores = np.empty((len(batch), 0))
            for classifier in self.links:
                scores = np.column_stack(
                    [
                        scores,
                        classifier.model.probabilities(FeatureBatch(*terms, scores)),
                    ]
                )
            return from_matrix(scores)

        return make_text_udf(predict, "array<double>")("text")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `p_<category>` and `is_<category>` columns for each category, without a shuffle.

        Null or empty texts have no terms and score the same as texts with only out-of-vocabulary terms.
        """
        temp_column = f"p_{self.links[0].category}"
        score_columns = {}
        for category_index, classifier in enumerate(self.links):
            probability = F.col(temp_column)[category_index]
            score_columns |= {
                f"p_{classifier.category}": probability,
                f"is_{classifier.category}": probability > classifier.threshold,
            }
        return docs.withColumn(temp_column, self._probabilities()).withColumns(
            score_columns
        )

    def drop_flagged(self, docs: DataFrame, category: str) -> DataFrame:
        """Filter out rows flagged for `category`, leaving the remaining rows unchanged."""
        category_index = [classifier.category for classifier in self.links].index(
            category
        )
        return docs.filter(
            self._probabilities()[category_index]
            <= self.links[category_index].threshold
        )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Sample up to `max_rows` distinct texts by `text_hash` and return their `terms`, `labels` and `fold`."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    doc_labels = labels.select(
        "doc_id",
        F.array(*[F.col(name).cast("boolean") for name in categories]).alias("labels"),
    )
    merged_labels = F.array(
        *[F.max(F.col("labels")[i]).cast("int") for i in range(len(categories))]
    )
    sampled_labels = (
        texts.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), merged_labels.alias("labels"))
        .orderBy("text_hash")
        .limit(settings.max_rows)
    )
    sample = texts.join(
        F.broadcast(checkpoint_and_clean_shuffle(sampled_labels)),
        ["doc_id", "text_hash"],
    ).dropDuplicates(["text_hash"])
    terms_udf = make_text_udf(
        lambda batch: to_lists(*_term_hashes(batch)), "array<long>"
    )
    fold = F.pmod("text_hash", F.lit(settings.folds)).alias("fold")
    return checkpoint_and_clean_shuffle(
        sample.select(
            "text_hash",
            F.array_distinct(terms_udf("text")).alias("terms"),
            "labels",
            fold,
        )
    )


def _log_likelihood_ratio(positives: Column, total: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's positive rate against `base_rate`, or null if it is not higher."""
    negatives = total - positives
    negative_term = F.when(
        negatives > 0, negatives * F.log(negatives / (total * (1 - base_rate)))
    ).otherwise(0.0)
    return F.when(
        positives > total * base_rate,
        positives * F.log(positives / (total * base_rate)) + negative_term,
    )


def _select_vocabularies(
    sample: DataFrame, n_categories: int, settings: ChainSettings
) -> dict[tuple[int, int], list[int]]:
    """Select the most predictive terms per (category index, held-out fold). Fold `settings.folds` holds out no rows."""
    model_keys = [
        (category_index, fold)
        for category_index in range(n_categories)
        for fold in range(settings.folds + 1)
    ]
    labels = [
        F.when(F.col("fold") != fold, F.col("labels")[category_index])
        for category_index, fold in model_keys
    ]
    count_exprs = [
        F.array(*map(agg_func, labels)).alias(name)
        for name, agg_func in {"hits": F.sum, "uses": F.count}.items()
    ]
    base_rates = [
        ((positives or 0) + 0.5) / (total + 1)
        for positives, total in zip(*sample.agg(*count_exprs).first())
    ]
    llr_scores = [
        _log_likelihood_ratio(F.col("hits")[i], F.col("uses")[i], rate)
        for i, rate in enumerate(base_rates)
    ]
    ranked_terms = (
        sample.select("labels", "fold", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
        .select("term", F.posexplode(F.array(*llr_scores)).alias("fit", "evidence"))
        .filter(F.col("evidence") >= MIN_LOG_LIKELIHOOD_RATIO)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("fit").orderBy(F.desc("evidence"), "term")
            ),
        )
    )
    vocabularies = defaultdict(list)
    for i, term in sorted(
        ranked_terms.filter(F.col("rank") <= settings.max_terms)
        .select("fit", "term")
        .collect()
    ):
        vocabularies[model_keys[i]].append(term)
    return vocabularies


def _fit_folds(
    train_df: DataFrame,
    category_index: int,
    vocabularies: Sequence[np.ndarray],
    settings: ChainSettings,
) -> list[LogisticModel]:
    """Fit a category's models: one per held-out fold, followed by a final model trained on all folds."""

    def fit(key: tuple[pa.Scalar], train_table: pa.Table) -> pa.Table:
        fold = key[0].as_py()
        train_table = train_table.sort_by("text_hash")
        features = FeatureBatch(
            *from_lists(train_table["terms"]), to_matrix(train_table["earlier"])
        )
        labels = train_table["label"].to_numpy()
        model = LogisticModel.fit(
            features, labels, vocabularies[fold], settings.penalty, settings.iterations
        )
        return pa.table({"left_out": [fold], "weights": [model.weights]}).filter(
            [labels.any()]
        )

    labelled = train_df.withColumn("label", F.col("labels")[category_index]).filter(
        "label IS NOT NULL"
    )
    replicated = labelled.withColumn(
        "left_out", F.explode(F.lit(list(range(len(vocabularies)))))
    )
    by_model = replicated.filter("left_out != fold").groupBy("left_out")
    weights_by_fold = dict(
        by_model.applyInArrow(fit, "left_out long, weights array<double>").collect()
    )
    return [
        (
            LogisticModel(vocabulary, np.array(weights_by_fold[fold]))
            if fold in weights_by_fold
            else LogisticModel.never(category_index)
        )
        for fold, vocabulary in enumerate(vocabularies)
    ]


def _with_out_of_fold_probabilities(
    train_df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Append each row's out-of-fold probability to its `earlier` array."""

    def predict(
        terms: pa.Array, previous_scores: pa.Array, folds: pa.Array
    ) -> pa.Array:
        features = FeatureBatch(*from_lists(terms), to_matrix(previous_scores))
        scores_by_model = np.array([model.probabilities(features) for model in models])
        return pa.array(scores_by_model[folds.to_numpy(), np.arange(len(folds))])

    probability = make_arrow_udf(predict, "double")("terms", "earlier", "fold")
    return checkpoint_and_clean_shuffle(
        train_df.withColumn("earlier", F.array_append("earlier", probability))
    )


def _find_best_threshold(train_df: DataFrame, category_index: int) -> float:
    """Return the threshold with the best out-of-fold F1 among those with precision above 50%, or 0.5 if none exists."""
    label = F.col("labels")[category_index]
    by_score = train_df.filter(label.isNotNull()).groupBy(
        F.col("earlier")[category_index].alias("score")
    )
    ranked = (
        by_score.agg(F.sum(label), F.count("*"))
        .toArrow()
        .sort_by([("score", "descending")])
    )
    scores, positives, totals = (column.to_numpy() for column in ranked.columns)
    true_positives = np.cumsum(positives)[:-1]
    n_flagged = np.cumsum(totals)[:-1]
    f1 = np.where(
        2 * true_positives > n_flagged,
        2 * true_positives / (n_flagged + positives.sum()),
        0.0,
    )
    if not f1.any():
        return 0.5
    best_index = int(f1.argmax())
    return float(scores[best_index] + scores[best_index + 1]) / 2


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Train a classifier chain over `categories`, in order. `labels` has `doc_id` and one 0/1 column per category.

    Duplicate texts count once and are positive if any copy is positive. A null label excludes the text
    from training for that category only. A category with no positive examples always has probability 0.
    """
    sample = _sample_training_data(docs, labels, categories, settings)
    vocabularies = _select_vocabularies(sample, len(categories), settings)
    selected_terms = np.array(
        [term for terms in vocabularies.values() for term in terms], np.int64
    )

    def filter_terms(term_lists: pa.Array) -> pa.Array:
        terms, offsets = from_lists(term_lists)
        selected_indices = np.flatnonzero(np.isin(terms, selected_terms))
        return to_lists(
            terms[selected_indices], np.searchsorted(selected_indices, offsets)
        )

    feature_columns = {
        "terms": make_arrow_udf(filter_terms, "array<long>")("terms"),
        "earlier": F.array().cast("array<double>"),
    }
    train_df = checkpoint_and_clean_shuffle(sample.withColumns(feature_columns))
    classifiers = []
    for category_index, category in enumerate(categories):
        fold_vocabularies = [
            np.array(vocabularies[category_index, fold], np.int64)
            for fold in range(settings.folds + 1)
        ]
        *fold_models, final_model = _fit_folds(
            train_df, category_index, fold_vocabularies, settings
        )
        train_df = _with_out_of_fold_probabilities(train_df, fold_models)
        classifiers.append(
            CategoryClassifier(
                category, final_model, _find_best_threshold(train_df, category_index)
            )
        )
    return ToxicityChain(classifiers)
