"""Learned views of the cohort with Spark ML: a log-price model and market segments.

Both fit distributed estimators on cohort rows (a random forest whose trees
are grown from per-partition split statistics; ``KMeans`` with k-means||
initialisation), so training scales with the cluster, not the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import work_root

CATEGORICAL = ("lga", "property_type")
NUMERIC = ("bedrooms", "bathrooms", "toilets")
FLAGS = ("is_furnished", "is_serviced", "is_shared")


def _features(df: DataFrame) -> DataFrame:
    out = df.withColumn("label", F.ln(F.col("price")))
    for c in NUMERIC:
        out = out.withColumn(f"{c}_x", F.col(c).cast("double"))
    for c in FLAGS:
        out = out.withColumn(f"{c}_x", F.when(F.col(c) == "yes", 1.0).otherwise(0.0))
    return out


def _price_pipeline(trees: int, depth: int, seed: int) -> Pipeline:
    """Indexed district and type (kept categorical by their metadata), room counts and flags."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    assembler = VectorAssembler(inputCols=[f"{c}_i" for c in CATEGORICAL] + [f"{c}_x" for c in NUMERIC + FLAGS],
                                outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                                   maxBins=64, seed=seed)
    return Pipeline(stages=[*indexers, assembler, forest])


def _rmse(df: DataFrame, prediction: str) -> float:
    value = df.agg(F.sqrt(F.avg((F.col("label") - F.col(prediction)) ** 2))).collect()[0][0]
    return float(value) if value is not None else float("nan")


def price_model_report(cohort_with_run: DataFrame, test_day, trees: int = 50, depth: int = 8,
                       seed: int = 3) -> DataFrame:
    """Per feed: train on runs before ``test_day``, test on ``test_day``; RMSE of ln(price).

    The baseline always predicts the mean training label. The model is a
    random forest on district, type, room counts and flags, which captures
    district-by-type price levels that an additive model misses.
    """
    spark = cohort_with_run.sparkSession
    rows = []
    for feed in ("rent", "sale"):
        data = _features(cohort_with_run.filter(F.col("listing_type") == feed))
        train = data.filter(F.col("run_date") < F.lit(test_day)).cache()
        test = data.filter(F.col("run_date") == F.lit(test_day)).cache()
        n_train, n_test = train.count(), test.count()
        if n_train == 0 or n_test == 0:
            rows.append((feed, n_train, n_test, None, None))
            continue
        mean_label = train.agg(F.avg("label")).collect()[0][0]
        baseline = _rmse(test.withColumn("baseline", F.lit(mean_label)), "baseline")
        model = _price_pipeline(trees, depth, seed).fit(train)
        rows.append((feed, n_train, n_test, baseline, _rmse(model.transform(test), "prediction")))
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(rows, "listing_type string, train_rows bigint, test_rows bigint, "
                                       "rmse_baseline double, rmse_model double")


def market_segments(cohort: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster cohort rows by log price per room, log size and log district price level, per feed.

    Size is covered area, else total area; rows with neither take their
    feed's median size. The district level is the mean price of the row's
    (lga, feed) group, a table bounded by districts x feeds and broadcast.
    Features are standardised within each feed before clustering. A feed's
    rows are stored first, as levels, medians and the fit each read them again.
    """
    work_root(cohort.sparkSession)
    size = F.coalesce(F.when(F.col("covered_area") > 0, F.col("covered_area")),
                      F.when(F.col("total_area") > 0, F.col("total_area")))
    out = None
    for feed in ("rent", "sale"):
        rows = cohort.filter(F.col("listing_type") == feed).checkpoint()
        levels = rows.groupBy("lga", "listing_type").agg(F.avg("price").alias("district_level"))
        base = (rows.join(F.broadcast(levels), ["lga", "listing_type"])
                .withColumn("price_per_room", F.col("price") / F.greatest(F.col("bedrooms"), F.lit(1)))
                .withColumn("size", size))
        medians = base.groupBy("listing_type").agg(F.percentile_approx("size", 0.5).alias("median_size"))
        filled = base.join(F.broadcast(medians), "listing_type").withColumn(
            "size_filled", F.coalesce(F.col("size"), F.col("median_size"), F.lit(1.0)))
        part = filled.select("*", F.ln("price_per_room").alias("f_ppr"), F.ln("size_filled").alias("f_size"),
                             F.ln("district_level").alias("f_level"))
        assembler = VectorAssembler(inputCols=["f_ppr", "f_size", "f_level"], outputCol="raw_features")
        scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
        kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
        fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(part)
        labelled = fitted.transform(part).select(*cohort.columns, "price_per_room", "size_filled", "district_level",
                                                 F.col("segment").cast("int"))
        out = labelled if out is None else out.unionByName(labelled)
    return out
