"""A quality classifier that uses gradient-boosted trees on document-level text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from meterhouse.llm.batches import Ragged, map_texts
from meterhouse.llm.boosting import (
    BoostingConfig,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from meterhouse.llm.sampling import bounded_sample
from meterhouse.llm.text_statistics import build_feature_matrix

# The feature matrix for this many examples takes 4 MB.
MAX_EXAMPLES = 50_000
QUALITY_THRESHOLD = 0.5


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> GradientBoostedTrees:
    """Train a classifier on at most `max_examples` documents, using the 0/1 `quality` per `doc_id` in `labels`.

    Labels with a null id, a null quality or no matching document are ignored. Multiple labels for an id are averaged,
    and every row with that id is a training example. With no examples, the model scores every text 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(texts)
        return Ragged.of_lengths(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        ).to_arrow()

    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    # The sample size is bounded, so it is safe to broadcast, which avoids shuffling the texts.
    sampled_labels = broadcast(
        bounded_sample(mean_labels, xxhash64("doc_id"), max_examples)
    )
    labelled = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = labelled.select(
        "doc_id",
        "quality",
        map_texts("text", extract_features, "array<float>").alias("figures"),
    )
    examples = (
        features.orderBy(xxhash64("doc_id", "figures")).limit(max_examples).toArrow()
    )
    return fit_boosted_trees(
        np.array(list(examples["figures"].to_numpy())),
        examples["quality"].to_numpy(),
        boosting_config,
    )


def quality_score(model: GradientBoostedTrees, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality, based only on its full content. Null is scored as empty."""
    return map_texts(
        text,
        lambda texts: pa.array(model.predict(build_feature_matrix(texts))),
        "double",
    )


def drop_low_quality(
    documents: DataFrame,
    model: GradientBoostedTrees,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Keep rows that score at or above `threshold`. Duplicate rows are kept or dropped together."""
    return documents.where(quality_score(model) >= threshold)
