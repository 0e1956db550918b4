"""A quality classifier that learns from heuristics instead of labelled documents.

Several heuristics vote on each document.  Expectation-maximisation estimates
from their agreement how accurate each one is (Dawid and Skene, 1979), which
gives every document a probability of being good.  These soft labels
train a linear scorer on hashed tokens, which also judges documents on which
the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Documents that the linear scorer is fitted on, at most; votes are counted over all.
SAMPLE_DOCUMENTS = 20_000
FEATURES = 1 << 14
STEPS = 200


def votes(text: Column) -> dict[str, Column]:
    """What each heuristic says: 1 good, 0 bad, -1 nothing."""
    size = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / size

    return {
        "length": F.when(F.regexp_count(text, F.lit(r"\S+")) > 60, 1).otherwise(-1),
        "prose": F.when(share(r"[^\p{L}\s]+") > 0.93, 1).otherwise(0),
        "symbols": F.when(share(r"[^#*$%&|<>]+") > 0.02, 0).otherwise(-1),
        "capitals": F.when(share(r"[^\p{Lu}]+") > 0.3, 0).otherwise(-1),
        "marks": F.when(share(r"[^!?]+") > 0.02, 0).otherwise(-1),
        "sentences": F.when(share(r"[^.]+") < 0.002, 0).otherwise(-1),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of being good for each pattern of votes (rows), given how often it occurs.

    Each heuristic has one accuracy, whichever way it votes.  At first all
    are taken to be right nine times in ten; then probabilities and accuracies
    are estimated in turn until they settle.
    """
    good, bad = patterns == 1, patterns == 0
    accuracy = np.full(patterns.shape[1], 0.9)
    p = np.full(len(patterns), 0.5)
    for _ in range(STEPS):
        weight = np.log(accuracy / (1 - accuracy))
        new = 1 / (1 + np.exp(bad @ weight - good @ weight))
        if np.abs(new - p).max() < 1e-6:
            break
        p = new
        right = (counts * p) @ good + (counts * (1 - p)) @ bad
        accuracy = (right + 9) / (counts @ (good | bad) + 10)
    return p


def _tokens(text: Column) -> Column:
    """Words reduced to their shapes, such as ``Aa.``, so that the scorer works in any language."""
    shape = F.regexp_replace(F.regexp_replace(text, r"\p{Ll}+", "a"), r"\p{Lu}+", "A")
    return F.split(F.regexp_replace(shape, r"[0-9]+", "9"), r"\s+")


def fit_quality_model(df: DataFrame, text: str = "text", sample: int = SAMPLE_DOCUMENTS) -> PipelineModel | None:
    """Fit on all votes over ``df`` and the soft labels of up to ``sample`` documents; None for an empty table."""
    voted = df.select(F.coalesce(F.col(text), F.lit("")).alias("_text")).select("_text", *(v.alias(k) for k, v in votes(F.col("_text")).items()))
    names = voted.columns[1:]
    found = voted.groupBy(*names).count().collect()  # at most three votes to the power of the heuristics
    if not found:
        return None
    good = estimate(np.array([r[:-1] for r in found]), np.array([r[-1] for r in found], np.float64))
    soft = df.sparkSession.createDataFrame([(*map(int, r[:-1]), float(p)) for r, p in zip(found, good, strict=True)], [*names, "good"])
    # A soft label is two weighted rows, one for each answer.
    answers = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    rows = voted.limit(sample).repartition(16).join(F.broadcast(soft), names).select(_tokens(F.col("_text")).alias("_tokens"), answers.alias("a"))
    hashing = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES)
    train = hashing.transform(rows.select("_tokens", "a.*")).select("_features", "label", "weight").persist()
    scorer = LogisticRegression(featuresCol="_features", weightCol="weight", regParam=0.01, maxIter=30, probabilityCol="_p", rawPredictionCol="_r", predictionCol="_y")
    model = PipelineModel([hashing, scorer.fit(train)])
    train.unpersist()
    return model


def score_quality(df: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """Add ``quality``, the probability that a text is good, and ``good`` (at least one half).

    Null counts as empty text.  All rows and other columns stay; columns with
    these names are replaced.  Without a model both are null.
    """
    df = df.drop(*(c for c in df.columns if c.lower() in ("quality", "good")))
    if model is None:
        return df.withColumns({"quality": F.lit(None).cast("double"), "good": F.lit(None).cast("boolean")})
    scored = model.transform(df.withColumn("_tokens", _tokens(F.coalesce(F.col(text), F.lit("")))))
    return scored.withColumn("quality", vector_to_array("_p")[1]).withColumn("good", F.col("quality") >= 0.5).select(*df.columns, "quality", "good")
