"""A link prediction model that ranks whom each user is likely to follow next.

A logistic regression is trained to recover held-out edges from among each user's two-hop neighbours
and unreciprocated followers. It is evaluated on a separate held-out test set. Timestamped edges are
split chronologically, holding out the latest, and other edges are split by hash.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_diff,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tallymark.operators.graph.model import Graph
from tallymark.operators.graph.suggestions import (
    EXCLUDED,
    get_top_candidates,
    by_go_betweens,
    rank_candidates,
)
from tallymark.operators.stats import union_by_name
from tallymark.sources.scratch import snapshot

# Number of edge folds: one for training, one for testing, and the rest form the observed graph.
FOLDS = 10
EXAMPLES_PER_USER = 100

_FEATURES = ("go_betweens", "follows_back", "popularity")
# Bit flags in ``marks``: the candidate follows the user, or the user's edge to it is held out.
_FOLLOWER, _HIDDEN = 1, 2


@dataclass(frozen=True)
class LinkModel:
    """The log-odds of a follow, as an intercept and a non-negative weight per feature.

    If ``is_fitted`` is false, the weights are heuristic defaults for graphs too small to train on.
    """

    intercept: float = 0.0
    go_betweens: float = 1.0
    follows_back: float = 1.0
    popularity: float = 0.0
    is_fitted: bool = False

    def log_odds(self, candidates: pd.DataFrame) -> pd.Series:
        """Score the candidates that have an intermediary or follow the user; others get NaN."""
        features = _extract_features(candidates)
        logits = self.intercept + sum(
            getattr(self, name) * features[name] for name in _FEATURES
        )
        return logits.where(features["go_betweens"] + features["follows_back"] > 0)


def train(
    graph: Graph, k: int = 5, examples_per_user: int = EXAMPLES_PER_USER
) -> tuple[LinkModel, DataFrame]:
    """Return the fitted model, and the held-out ``recall`` at ``k`` for it and the baseline.

    Training uses each user's top ``examples_per_user`` candidates under the default weights. This
    selection is exact, so size settings do not affect the model.
    """
    fold = pmod(xxhash64("src", "dst"), lit(FOLDS))
    return _train(graph.edges.withColumn("fold", fold), k, examples_per_user)


def train_on_history(
    events: DataFrame, k: int = 5, examples_per_user: int = EXAMPLES_PER_USER
) -> tuple[LinkModel, DataFrame]:
    """Like :func:`train`, but on follow events, testing on the last tenth of their time range.

    Each pair keeps its earliest event. Self-follows and events with nulls are dropped.
    """
    seconds = timestamp_diff(
        "SECOND", lit("1970-01-01").cast("timestamp_ntz"), "followed_at"
    )
    edges = events.select("follower_id", "followed_id", seconds).toDF(
        "src", "dst", "time"
    )
    follows = snapshot(
        edges.dropna()
        .where("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("time").alias("time")),
        first=zeroifnull(F.min("time")),
        last=zeroifnull(F.max("time")),
    )
    min_time = follows.metrics["first"]
    max_time = follows.metrics["last"]
    fold = floor((max_time - col("time")) * FOLDS / (max_time - min_time + 1))
    return _train(
        follows.df.select("src", "dst", fold.alias("fold")), k, examples_per_user
    )


def recommend(graph: Graph, model: LinkModel, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` suggestions, with a 0-1 ``score`` and supporting features."""
    top_candidates = get_top_candidates(
        graph, k, model.log_odds, _get_follower_candidates(graph)
    )
    return top_candidates.select(
        "user_id",
        "place",
        "suggested_id",
        (1 / (1 + exp(-col("merit")))).alias("score"),
        "via_count",
        _has_flag(_FOLLOWER).alias("is_follower"),
    )


def _train(
    edges: DataFrame, k: int, examples_per_user: int
) -> tuple[LinkModel, DataFrame]:
    """Train on ``fold`` 1 and test on fold 0, computing features from the other ``edges`` only."""
    fold = col("fold")
    observed = Graph.of_pairs(
        edges.where(fold > 1).select("src", "dst", lit(1).alias("times"))
    )
    test_edges, train_edges = (
        edges.where(fold == fold_id).drop("fold") for fold_id in (0, 1)
    )

    def flag_candidates(*edge_sets: tuple[DataFrame, int]) -> DataFrame:
        flagged = (df.withColumn("marks", lit(flag)) for df, flag in edge_sets)
        return union_by_name(_get_follower_candidates(observed), *flagged)

    train_flags = flag_candidates((train_edges, _HIDDEN))
    model = _fit(
        get_top_candidates(
            observed, examples_per_user, LinkModel().log_odds, train_flags
        )
    )

    test_flags = flag_candidates((train_edges, EXCLUDED), (test_edges, _HIDDEN))
    scorers = {"model": model.log_odds, "go_betweens": by_go_betweens}
    test_count = lit(test_edges.count()).cast("long")

    def build_metrics(ranking_idx: int, name: str) -> Column:
        hits = count_if(_has_flag(_HIDDEN) & (col("ranking") == ranking_idx))
        return struct(
            lit(name).alias("ranking"),
            test_count.alias("held_out"),
            hits.alias("found"),
            try_divide(hits, test_count).alias("recall"),
        )

    metrics = array(*(build_metrics(i, name) for i, name in enumerate(scorers)))
    ranked = rank_candidates(observed, k, list(scorers.values()), test_flags)
    return model, ranked.agg(metrics.alias("results")).select(inline("results"))


def _get_follower_candidates(graph: Graph) -> DataFrame:
    return graph.edges.select("dst", "src", lit(_FOLLOWER)).toDF("src", "dst", "marks")


def _has_flag(flag: int) -> Column:
    return col("marks").bitwiseAND(flag) != 0


def _extract_features(candidates: pd.DataFrame) -> dict[str, pd.Series]:
    return {
        "go_betweens": np.log1p(candidates["via_count"]),
        "follows_back": (candidates["marks"] & _FOLLOWER).astype(float),
        "popularity": np.log1p(candidates["in_degree"]),
    }


def _fit(candidates: DataFrame) -> LinkModel:
    """Fit on distinct examples weighted by count, or use the defaults if a class is missing."""
    counts = candidates.groupBy("via_count", "in_degree", "marks").count()
    schema = counts.withColumns(dict.fromkeys(_FEATURES, lit(0.0))).schema
    features = counts.mapInPandas(
        lambda batches: (pdf.assign(**_extract_features(pdf)) for pdf in batches),
        schema,
    )
    labelled = features.withColumn("label", _has_flag(_HIDDEN).cast("double"))
    examples = snapshot(labelled, mixed=F.min("label") < F.max("label"))
    if not examples.metrics["mixed"]:
        return LinkModel()
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1e-6,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(_FEATURES), [0.0] * len(_FEATURES)
        ),
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    fitted = estimator.fit(assembler.transform(examples.df))
    return LinkModel(
        fitted.intercept, *fitted.coefficients.toArray().tolist(), is_fitted=True
    )
