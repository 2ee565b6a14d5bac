"""Price models and map segments over the stored listings table.

Fitting uses Spark ML: ordinary least squares through the normal
equations, whose Gram matrix is summed across tasks (its size depends on
the number of features, not rows), and k-means with k-means|| seeding.
Only the fitted parameters — a handful of numbers — reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlens.operators.market import price_per_sqm
from flatlens.schema import LISTING_COLUMNS

PRICE_TERMS = ["total_area", "number_of_rooms", "distance_to_center", "year_of_construction"]


def training_rows(listings: DataFrame, terms=PRICE_TERMS) -> DataFrame:
    """Distinct rows with a price and every model term."""
    cond = F.col("last_price").isNotNull()
    for t in terms:
        cond = cond & F.col(t).isNotNull()
    return listings.where(cond).distinct()


def fit_price_model(rows: DataFrame, terms=PRICE_TERMS):
    """Least-squares fit of last_price on ``terms`` with an intercept (no regularisation)."""
    data = VectorAssembler(inputCols=list(terms), outputCol="features").transform(
        rows.withColumn("label", F.col("last_price").cast("double"))
    )
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="normal", regParam=0.0, elasticNetParam=0.0,
        standardization=False, fitIntercept=True,
    ).fit(data)
    return model, data


def price_model_terms(spark: SparkSession, listings: DataFrame, terms=PRICE_TERMS) -> DataFrame:
    """(term, coefficient, r2): intercept and one coefficient per term, r2 on the training rows."""
    model, _ = fit_price_model(training_rows(listings, terms), terms)
    r2 = float(model.summary.r2)
    rows = [("intercept", float(model.intercept), r2)]
    rows += [(t, float(c), r2) for t, c in zip(terms, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double, r2 double")


def underpriced(listings: DataFrame, terms=PRICE_TERMS, sigmas: float = 2.0) -> DataFrame:
    """Training rows whose residual is below ``-sigmas`` population standard deviations."""
    model, data = fit_price_model(training_rows(listings, terms), terms)
    scored = model.transform(data).withColumn("residual", F.col("last_price") - F.col("prediction"))
    s = scored.agg(F.stddev_pop("residual")).first()[0] or 0.0
    return scored.where(F.col("residual") < F.lit(-sigmas * s)).select(
        *LISTING_COLUMNS, F.col("prediction").alias("predicted"), "residual"
    )


def location_clusters(spark: SparkSession, listings: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Assign distinct located listings to ``k`` market areas by position.

    Returns each listing with its area, the area's centre, its number of
    listings and mean price per m² (over rows with a price and area).
    """
    rows = listings.where(F.col("id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    data = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data).drop("features")
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lat double, centre_lon double",
    )
    ppsqm = F.when(F.col("last_price").isNotNull() & (F.col("total_area") > 0), F.col("last_price") / F.col("total_area"))
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_listings"), F.avg(ppsqm).alias("cluster_avg_price_per_sqm")
    )
    # ``centres`` has k rows, fixed by the caller; broadcasting it is safe.
    return (
        assigned.join(F.broadcast(centres), "cluster")
        .join(F.broadcast(stats), "cluster")
        .select("id", "lat", "lon", "district", "last_price", "total_area", F.col("cluster").cast("int"),
                "centre_lat", "centre_lon", F.col("cluster_listings").cast("bigint"), "cluster_avg_price_per_sqm")
    )


__all__ = ["price_per_sqm", "fit_price_model", "price_model_terms", "underpriced", "location_clusters"]
