"""Phones divided into segments of similar specifications."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimwright.plans.catalogue import SCORED_FEATURES, normalized_features
from dimwright.session import materialize

#: Divisions tried from different starting points; the closest one is kept.
STARTS = 6


def market_segments(rows: DataFrame, segments: int = 4, bounds: DataFrame | None = None, starts: int = STARTS) -> DataFrame:
    """Every fact row with a composite score, its six scaled features and its segment, numbered from 1.

    Segments are those of k-means over the features alone.  It runs on the
    distinct specifications, each weighted by its number of phones, so phones
    with equal features share a segment.  ``bounds`` is that of
    :func:`~dimwright.plans.catalogue.normalized_features`.
    """
    features = list(SCORED_FEATURES.values())
    scored = normalized_features(rows, bounds).where("composite_score is not null")
    scored = materialize(scored.select("brand_name", "model_name", "price", *features), "scored-phones")
    points = scored.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("_phones"))
    points = materialize(VectorAssembler(inputCols=features, outputCol="_point").transform(points), "phone-features")
    if points.limit(segments + 1).count() <= segments:  # each is a segment of its own
        numbered = points.select(*features, F.row_number().over(Window.orderBy(*features)).alias("segment"))
        return scored.join(numbered, features).select("brand_name", "model_name", "price", *features, "segment")
    means = KMeans(k=segments, featuresCol="_point", weightCol="_phones", predictionCol="_segment", maxIter=40)
    tried = [means.copy({means.seed: seed}).fit(points) for seed in range(starts)]
    best = min(tried, key=lambda model: model.summary.trainingCost)
    found = best.transform(points).select(*features, (F.col("_segment") + 1).alias("segment"))
    return scored.join(found, features).select("brand_name", "model_name", "price", *features, "segment")
