"""Models over the registry and the purchase history, trained with Spark ML.

Training is distributed by Spark ML; only model parameters (a few centroids,
feature means) and a bounded number of merchants between two clusters ever reach
the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchlens.functions.bands import sales_range_rank
from merchlens.functions.calendar import month_index, month_sort_of_index, present, with_parsed_time
from merchlens.functions.money import cents
from merchlens.plans.prepare import dedupe_merchants
from merchlens.sources.delivery import combined_history
from merchlens.sources.schemas import UNKNOWN_CATEGORY
from merchlens.workspace import ensure_checkpoint_dir

# Features of the merchant segments: size measures and recent sales trend.
CLUSTER_FEATURES = ["numerical_1", "numerical_2", "avg_sales_lag3", "avg_sales_lag6",
                    "avg_sales_lag12"]

# Lag features the sales-band model learns from.
BAND_FEATURES = ["numerical_1", "numerical_2",
                 "avg_sales_lag3", "avg_purchases_lag3", "active_months_lag3",
                 "avg_sales_lag6", "avg_purchases_lag6", "active_months_lag6",
                 "avg_sales_lag12", "avg_purchases_lag12", "active_months_lag12"]

VALID_BANDS = ["A", "B", "C", "D", "E"]


def _finite(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def _settle(points: np.ndarray, sums: np.ndarray, counts: np.ndarray, start: np.ndarray,
            centers: np.ndarray, reach: float) -> np.ndarray:
    """Turns of k-means in which only ``points`` can change their cluster.

    ``sums`` and ``counts`` are those of all other members per cluster. Each of
    them is nearer to its centroid than to any other by ``reach`` at least, with
    centroids at ``start``, and so stays while no centroid is half of that away.
    Ends there, when no point changes, or before a cluster without members.
    """
    before = None
    while 2.000001 * np.sqrt(((centers - start) ** 2).sum(axis=1)).max() < reach:
        own = np.stack([((points - c) ** 2).sum(axis=1) for c in centers], axis=1).argmin(axis=1)
        members = counts + np.bincount(own, minlength=len(centers))
        if np.array_equal(own, before) or not members.all():
            break
        added = [np.bincount(own, weights=z, minlength=len(centers)) for z in points.T]
        before, centers = own, (sums + np.stack(added, axis=1)) / members[:, None]
    return centers


def merchant_clusters(merchants: DataFrame, k: int = 8, seed: int = 11,
                      max_iter: int = 1000, border: int = 100_000) -> DataFrame:
    """Segment deduplicated merchants into ``k`` groups with k-means.

    Features are standardised to mean 0 and population standard deviation 1
    over the merchants whose features are all finite. After Spark's k-means,
    centroids are set to the mean of their members until they stay where they
    are, so the result is a fixed point: each merchant's centroid is a nearest
    one. Sums may differ in the last bits from run to run; that alone moves no
    centroid. The centroid of a cluster that loses all members moves to
    the merchant farthest from its own. With fewer than ``k`` different merchants,
    or if ``max_iter`` turns over all merchants don't settle, there is an error
    instead of a result. Returns merchant_id, cluster and distance to the centroid.

    Late turns move few merchants, all near the border of two clusters. So
    between two turns over all merchants, up to ``border`` of those nearest to one
    take turns alone, as long as no other merchant can change its cluster.
    """
    ensure_checkpoint_dir(merchants.sparkSession)
    usable = dedupe_merchants(merchants).where(
        reduce(lambda a, b: a & b, [_finite(c) for c in CLUSTER_FEATURES]))
    usable = usable.select("merchant_id", *CLUSTER_FEATURES).checkpoint(eager=True)
    moments = usable.agg(*[F.avg(c).alias(f"m_{c}") for c in CLUSTER_FEATURES],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in CLUSTER_FEATURES]).first()
    zcols = [f"z_{c}" for c in CLUSTER_FEATURES]
    scaled = usable.select("merchant_id", *[
        ((F.col(c) - F.lit(moments[f"m_{c}"])) / F.lit(moments[f"s_{c}"] or 1.0)).alias(f"z_{c}")
        for c in CLUSTER_FEATURES])
    vectors = VectorAssembler(inputCols=zcols, outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=100, initMode="k-means||",
                   featuresCol="features", predictionCol="cluster").fit(vectors)
    centers = np.array(model.clusterCenters(), dtype=float)
    centers = np.vstack([centers, *[centers[:1]] * (k - len(centers))])  # empty at first, so these move away

    def placed(centers: np.ndarray) -> DataFrame:
        """Merchants with their cluster, squared distance, and how much nearer it is than the next, as a power of 2."""
        squared = F.array(*[reduce(lambda a, b: a + b, [
            (F.col(z) - F.lit(float(x))) * (F.col(z) - F.lit(float(x))) for z, x in zip(zcols, c, strict=True)])
            for c in centers])
        away = scaled.select("*", squared.alias("_all")).select("*", F.array_min("_all").alias("away"))
        lead = F.sqrt(F.get(F.array_sort("_all"), F.lit(1))) - F.sqrt("away")
        return away.select("merchant_id", *zcols, "away", (F.array_position("_all", F.col("away")) - 1).cast("int").alias(
            "cluster"), F.when(lead > 0, F.floor(F.log2(lead))).otherwise(-1100).alias("lead"))

    for _ in range(max_iter):
        now = placed(centers)
        parts = now.groupBy("cluster", "lead").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(z).alias(z) for z in zcols]).orderBy("lead", "cluster").collect()

        def totals(least: float) -> tuple[np.ndarray, np.ndarray]:
            sums, counts = np.zeros((k, len(zcols))), np.zeros(k)
            for r in parts:
                if r["lead"] >= least:
                    sums[r["cluster"]] += [r[z] for z in zcols]
                    counts[r["cluster"]] += r["n"]
            return sums, counts

        sums, counts = totals(-np.inf)
        held = counts > 0
        moved = np.where(held[:, None], sums / np.maximum(counts, 1)[:, None], centers)
        if not held.all():
            farthest = placed(moved).orderBy(F.desc("away"), *zcols).first()
            if farthest is None or farthest["away"] < 1e-18:
                raise ValueError(f"there are fewer than {k} different merchants to form clusters of")
            moved[held.argmin()] = [farthest[z] for z in zcols]
        elif np.allclose(moved, centers, rtol=1e-10, atol=1e-10):
            break
        else:
            leads = sorted({r["lead"] for r in parts})
            least = next((x for x in reversed(leads) if sum(r["n"] for r in parts if r["lead"] < x) <= border), leads[0])
            reach = 2.0 ** least
            if 2.000001 * np.sqrt(((moved - centers) ** 2).sum(axis=1)).max() < reach:
                near = now.where(F.col("lead") < least).select(*zcols).toArrow()
                points = np.stack([near[z].to_numpy() for z in zcols], axis=1)
                moved = _settle(points, *totals(least), centers, moved, reach)
        centers = moved
    else:
        raise RuntimeError(f"clusters didn't settle within {max_iter} turns")
    return placed(centers).select("merchant_id", "cluster", F.sqrt("away").alias("distance"))


def _band_features(df: DataFrame) -> DataFrame:
    """Model inputs: the lags (non-finite ones become 0 with a flag, so no row is
    dropped) and the ordinal purchase-count band, which tracks the sales band."""
    cols = []
    for c in BAND_FEATURES:
        cols.append(F.when(_finite(c), F.col(c).cast("double")).otherwise(F.lit(0.0)).alias(c))
        cols.append(F.when(_finite(c), F.lit(0.0)).otherwise(F.lit(1.0)).alias(f"{c}_missing"))
    cols.append(sales_range_rank("most_recent_purchases_range", VALID_BANDS).cast("double")
                .alias("purchases_band"))
    return df.select("merchant_id", "most_recent_sales_range", *cols)


def predict_sales_range(merchants: DataFrame, holdout: float = 0.2, seed: int = 7,
                        num_trees: int = 60, max_depth: int = 8) -> DataFrame:
    """Predict each merchant's sales band from its lag features and purchase-count band.

    A random forest is trained on deduplicated merchants with a valid band
    (exactly ``A`` to ``E``), leaving out a held-out share chosen by a hash of
    the merchant id. Returns one row per merchant with its recorded band, the
    predicted band, the prediction's probability, whether the recorded band is
    valid, the band to use (recorded when valid, else predicted), and whether
    the merchant was held out of training.
    """
    kept = _band_features(dedupe_merchants(merchants))
    valid = F.col("most_recent_sales_range").isin(*VALID_BANDS)
    bucket = F.abs(F.xxhash64("merchant_id", F.lit(seed))) % F.lit(1000)
    labelled = kept.withColumn("held_out", bucket < F.lit(int(holdout * 1000)))
    train = labelled.where(valid & ~F.col("held_out"))
    inputs = BAND_FEATURES + [f"{c}_missing" for c in BAND_FEATURES] + ["purchases_band"]
    model = Pipeline(stages=[
        StringIndexer(inputCol="most_recent_sales_range", outputCol="label",
                      stringOrderType="alphabetAsc", handleInvalid="skip"),
        VectorAssembler(inputCols=inputs, outputCol="features"),
        RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed,
                               labelCol="label", featuresCol="features"),
    ]).fit(train)
    bands = model.stages[0].labels
    scored = model.stages[2].transform(model.stages[1].transform(labelled))
    predicted = F.element_at(F.array(*[F.lit(b) for b in bands]),
                             F.col("prediction").cast("int") + F.lit(1))
    return scored.select(
        "merchant_id", F.col("most_recent_sales_range").alias("sales_range"),
        predicted.alias("predicted_range"),
        F.array_max(vector_to_array("probability")).alias("probability"),
        valid.alias("valid_band"),
        F.when(valid, F.col("most_recent_sales_range")).otherwise(predicted).alias("filled_range"),
        "held_out")


def _empty_forecast(df: DataFrame) -> DataFrame:
    """An empty forecast, for a history without any parsed time."""
    return df.sparkSession.createDataFrame(
        [], "category string, month_sort string, forecast_revenue double")


def monthly_revenue(history: DataFrame) -> DataFrame:
    """Revenue per category and month number (_mi), with 0 for months without trade."""
    sums = (with_parsed_time(history)
            .select(F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
                    month_index("_ts").alias("_mi"), cents("purchase_amount").alias("_c"))
            .groupBy("category", "_mi")
            .agg((F.coalesce(F.sum("_c"), F.lit(0)) / F.lit(100.0)).alias("_y"), present("_mi"))
            .where(F.col("_present").isNotNull()).drop("_present").checkpoint(eager=True))
    span = sums.agg(F.min("_mi").alias("first"), F.max("_mi").alias("last")).first()
    if span["last"] is None:
        return sums
    months = F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("_mi")
    every = sums.select("category").distinct().select("category", months)
    return every.join(sums, ["category", "_mi"], "left").fillna(0.0, ["_y"])


def robust_trend(monthly: DataFrame) -> DataFrame:
    """Slope and intercept per category: medians over pairs of months, and over months.

    A month that one huge purchase lifts changes few of the pairs, so it barely
    moves the line. There are a few hundred pairs per category.
    """
    a, b = monthly.alias("a"), monthly.alias("b")
    pairs = a.join(b, (F.col("a.category") == F.col("b.category")) & (F.col("a._mi") < F.col("b._mi")))
    slopes = pairs.groupBy(F.col("a.category").alias("category")).agg(F.median(
        (F.col("b._y") - F.col("a._y")) / (F.col("b._mi") - F.col("a._mi"))).alias("slope"))
    return (monthly.join(slopes, "category", "left").withColumn("slope", F.coalesce("slope", F.lit(0.0)))
            .groupBy("category", "slope")
            .agg(F.median(F.col("_y") - F.col("slope") * F.col("_mi")).alias("intercept")))


def forecast_category_revenue(purchases: DataFrame, delivery: DataFrame,
                              horizon: int = 3) -> DataFrame:
    """Forecast the next ``horizon`` months of revenue per category by a robust trend.

    Monthly revenue per category (NULL as ``Unknown category``) comes from the
    history with the new delivery appended (repeats counted once), with 0 for
    months without trade. See ``robust_trend`` for the line that is extended.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    monthly = monthly_revenue(combined_history(purchases, delivery))
    last = monthly.agg(F.max("_mi").alias("last")).first()["last"]
    if last is None:
        return _empty_forecast(purchases)
    ahead = F.explode(F.sequence(F.lit(last + 1), F.lit(last + horizon))).alias("_mi")
    return (robust_trend(monthly).select("category", "slope", "intercept", ahead)
            .select("category", month_sort_of_index("_mi").alias("month_sort"),
                    F.round(F.col("intercept") + F.col("slope") * F.col("_mi"), 2)
                    .alias("forecast_revenue")))


def forecast_backtest(purchases: DataFrame, delivery: DataFrame, first: str = "2017-01",
                      last: str = "2018-02", horizon: int = 2) -> DataFrame:
    """The revenue forecast for months that have since arrived, against a plain baseline.

    The trend of ``forecast_category_revenue`` is learned per category from the
    months ``first`` to ``last`` of ``purchases`` alone and extended by
    ``horizon`` months. The baseline is the median of the learned months. Actual
    revenue comes from the history with the delivery appended. Categories are
    those with purchases in the learned months, as recorded; a month without
    revenue counts as 0. Errors are taken before rounding.
    """
    ensure_checkpoint_dir(purchases.sparkSession)
    start, end = (int(x[:4]) * 12 + int(x[5:]) - 1 for x in (first, last))

    def revenue(rows: DataFrame) -> DataFrame:
        return (with_parsed_time(rows).groupBy("category", month_index("_ts").alias("_mi"))
                .agg(F.coalesce(F.sum(cents("purchase_amount")), F.lit(0)).cast("double").alias("_y")))

    learned = (revenue(purchases).where(F.col("category").isNotNull() & F.col("_mi").between(start, end))
               .checkpoint(eager=True))
    months = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("_mi")
    monthly = (learned.select("category").distinct().select("category", months)
               .join(learned, ["category", "_mi"], "left").fillna(0.0, ["_y"]))
    ahead = F.explode(F.sequence(F.lit(end + 1), F.lit(end + horizon))).alias("_mi")
    expected = (robust_trend(monthly).join(monthly.groupBy("category").agg(F.median("_y").alias("_b")), "category")
                .select("category", "slope", "intercept", "_b", ahead)
                .withColumn("_f", F.col("intercept") + F.col("slope") * F.col("_mi")))
    actual = revenue(combined_history(purchases, delivery)).withColumnRenamed("_y", "_a")
    both = expected.join(actual, ["category", "_mi"], "left").fillna(0.0, ["_a"])

    def money(value: Column) -> Column:
        return F.round(value) / F.lit(100.0)

    f, b, a = F.col("_f"), F.col("_b"), F.col("_a")
    return both.select("category", month_sort_of_index("_mi").alias("month_sort"), money(f).alias("forecast"),
                       money(b).alias("baseline"), money(a).alias("actual"),
                       money(F.abs(f - a)).alias("forecast_error"), money(F.abs(b - a)).alias("baseline_error"))
