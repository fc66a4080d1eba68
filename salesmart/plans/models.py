"""Models over the star: customer segments, demand forecasts, recommendations
and a spend model.

Features are built with DataFrame aggregations (one row per customer or per
product-month) and the models are Spark ML estimators, so training and
scoring run on the cluster.  Every model takes a fixed seed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.top_scores import best_items
from salesmart.plans.warehouse import Star

SEED = 42


# --- customer segments -----------------------------------------------------------

def _nothing(df: DataFrame, schema: str) -> DataFrame:
    """What a model returns when there are no sales to learn from."""
    return df.sparkSession.createDataFrame([], schema)


def customer_features(star: Star) -> DataFrame:
    """Per customer: recency, frequency, spend and share of spend per product category."""
    sales = star.fact_sales.select("customer_id", "product_id", "date_id", "sale_total_price")
    dated = sales.join(star.dim_date.select("date_id", "full_date"), "date_id")
    as_of = dated.agg(F.max("full_date")).first()[0]
    base = dated.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("full_date")).alias("recency_days"),
        F.countDistinct("full_date").alias("frequency"),
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("double").alias("monetary"),
    )
    by_category = (
        sales.join(star.dim_product.select("product_id", F.coalesce("product_category", F.lit("unknown"))
                                           .alias("category")), "product_id")
        .groupBy("customer_id", "category")
        .agg(F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("double").alias("spend"))
    )
    total = Window.partitionBy("customer_id")
    shares = by_category.withColumn(
        "share", F.when(F.sum("spend").over(total) != 0, F.col("spend") / F.sum("spend").over(total)).otherwise(0.0))
    mix = shares.groupBy("customer_id").pivot("category").agg(F.first("share")).fillna(0.0)
    return base.join(mix, "customer_id", "left").fillna(0.0)


def customer_segments_kmeans(star: Star, k: int = 4) -> DataFrame:
    """Behaviour segments: k-means on scaled recency, frequency, spend and category mix.

    Returns customer_id, segment, the RFM values and the distance to the
    segment centre.
    """
    features = customer_features(star).cache()
    if features.isEmpty():
        return _nothing(features, "customer_id long, segment int, recency_days int, frequency long, monetary double, distance double")
    inputs = [c for c in features.columns if c != "customer_id"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(features)
    # One row per segment: k rows, safe to broadcast.
    centre_rows = features.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "segment int, centre array<double>")
    with_centre = scored.join(F.broadcast(centre_rows), "segment")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x))
    return with_centre.select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency", "monetary",
        dist.alias("distance"))


# --- demand forecast ------------------------------------------------------------------

LAGS = 3


def product_month_units(star: Star) -> DataFrame:
    """Units per product and calendar month, with zero-unit months filled in.

    Each product gets every month from its first sale to the last month in
    the data (a per-product ``sequence``, not a product x month grid).
    1970-01-01 stands for an unknown date, so its sales belong to no month.
    """
    months = (
        star.fact_sales.select("product_id", "date_id", "sale_quantity")
        .join(star.dim_date.where("full_date <> DATE '1970-01-01'").select("date_id", (F.col("year_num") * 12 + F.col("month_num") - 1).alias("m")),
              "date_id")
        .groupBy("product_id", "m")
        .agg(F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("double").alias("units"))
    )
    last = months.agg(F.max("m")).first()[0]
    spans = months.groupBy("product_id").agg(F.min("m").alias("first"))
    grid = spans.select("product_id", F.explode(F.sequence("first", F.lit(last).cast("int"))).alias("m"))
    return grid.join(months, ["product_id", "m"], "left").fillna(0.0, subset=["units"])


def _with_lags(units: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("m")
    out = units
    for i in range(1, LAGS + 1):
        out = out.withColumn(f"lag{i}", F.lag("units", i).over(w))
    return out.withColumn("month_of_year", (F.col("m") % 12).cast("double"))


def product_demand_forecast(star: Star) -> DataFrame:
    """Next month's units per product from its last three months.

    A linear model on the three previous months and the calendar month is
    trained on all products' history and applied to each product's latest
    months.  Returns product_id, forecast_year, forecast_month,
    forecast_units (never below zero).
    """
    units = product_month_units(star).cache()
    lagged = _with_lags(units)
    features = [f"lag{i}" for i in range(1, LAGS + 1)] + ["month_of_year"]
    train = lagged.dropna(subset=features)
    if train.isEmpty():  # no product has a month with three before it
        return _nothing(units, "product_id long, forecast_year int, forecast_month int, forecast_units double")
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="units",
                                                         regParam=0.1)]).fit(train)
    w = Window.partitionBy("product_id").orderBy("m")
    nxt = units.select(
        "product_id",
        (F.col("m") + 1).alias("m"),
        *[F.lag("units", i - 1).over(w).alias(f"lag{i}") if i > 1 else F.col("units").alias("lag1")
          for i in range(1, LAGS + 1)],
        F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("m"))).alias("__latest"),
    ).where(F.col("__latest") == 1).fillna(0.0).withColumn("month_of_year", (F.col("m") % 12).cast("double"))
    scored = model.transform(nxt)
    return scored.select(
        "product_id",
        (F.col("m") / 12).cast("int").alias("forecast_year"),
        (F.col("m") % 12 + 1).cast("int").alias("forecast_month"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"),
    )


# --- recommendations --------------------------------------------------------------------

def product_recommendations(star: Star, k: int = 10, rank: int = 16, iterations: int = 10) -> DataFrame:
    """Ten products per customer by implicit-feedback ALS on purchase counts.

    They are the best of all products, though most pairs need no scoring.
    Returns customer_id, rank (1..k), product_id, score.
    """
    counts = star.fact_sales.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("n")).cache()
    if counts.isEmpty():
        return _nothing(counts, "customer_id long, rank int, product_id long, score double")
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="n", implicitPrefs=True, rank=rank,
              maxIter=iterations, regParam=0.05, alpha=10.0, seed=SEED, coldStartStrategy="drop")
    model = als.fit(counts.select(F.col("customer_id").cast("int"), F.col("product_id").cast("int"), "n"))
    return best_items(model.userFactors, model.itemFactors, k).select(
        F.col("user").alias("customer_id"),
        "rank",
        F.col("item").alias("product_id"),
        F.col("score").cast("float").cast("double").alias("score"),
    )


# --- spend model ------------------------------------------------------------------------------

def _quarter_index(date_col: str) -> F.Column:
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def _history(dated: DataFrame, customers: DataFrame, before_quarter: int) -> DataFrame:
    past = dated.where(F.col("q") < before_quarter)
    hist = past.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("double").alias("spend"),
        (F.lit(before_quarter) - F.max("q")).cast("double").alias("quarters_since"),
        F.coalesce(F.sum(F.when(F.col("q") == before_quarter - 1, F.col("sale_total_price"))), F.lit(0))
        .cast("double").alias("last_quarter_spend"),
    )
    return hist.join(customers, "customer_id")


HISTORY_FEATURES = ["orders", "spend", "quarters_since", "last_quarter_spend"]
PROFILE_GROUPS = ["country", "pet_type", "age_band"]
# Pseudo-count pulling each profile group's residual mean towards zero.
SHRINKAGE = 100


def customer_spend_model(star: Star) -> DataFrame:
    """Predicted next-quarter spend per customer, with the model's held-out error.

    Training pairs: purchase history before the last quarter with sales
    (orders, spend, quarters since the last purchase, last quarter's spend)
    and that quarter's spend as label.  A linear model through the origin
    on the history carries the prediction; country, pet type and age band
    then add their mean residual, shrunk towards zero by ``SHRINKAGE``
    pseudo-customers so that small groups barely move it.  The model is fitted
    on a customer-hash split and scored on the held-out customers, then
    applied to the full history to predict the next quarter.  Returns
    customer_id, predicted_spend, holdout_rmse and baseline_rmse (the held-out
    error of repeating last quarter's spend).
    """
    sales = star.fact_sales.select("customer_id", "date_id", "sale_total_price").join(
        star.dim_date.select("date_id", "full_date"), "date_id").withColumn("q", _quarter_index("full_date"))
    customers = star.dim_customer.select(
        "customer_id",
        F.coalesce("country", F.lit("unknown")).alias("country"),
        F.coalesce("pet_type", F.lit("unknown")).alias("pet_type"),
        F.coalesce(F.floor(F.col("age") / 10), F.lit(-1)).alias("age_band"))
    last_q = sales.agg(F.max("q")).first()[0]
    if last_q is None:
        return _nothing(sales, "customer_id long, predicted_spend double, holdout_rmse double, baseline_rmse double")
    labels = sales.where(F.col("q") == last_q).groupBy("customer_id").agg(
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("double").alias("label"))
    rows = _history(sales, customers, last_q).join(labels, "customer_id", "left").fillna(0.0, ["label"])
    holdout = (F.abs(F.xxhash64("customer_id")) % 5) == 0
    train = rows.where(~holdout).cache()
    test = rows.where(holdout)

    history = Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", fitIntercept=False, predictionCol="hist"),
    ]).fit(train)
    residuals = history.transform(train).withColumn("r", F.col("label") - F.col("hist"))
    # One row per profile group value: small tables.
    adjustments = {
        g: residuals.groupBy(g).agg((F.sum("r") / (F.count(F.lit(1)) + SHRINKAGE)).alias(f"adj_{g}")).cache()
        for g in PROFILE_GROUPS
    }

    def predict(df: DataFrame) -> DataFrame:
        out = history.transform(df)
        for g, adj in adjustments.items():
            out = out.join(adj, g, "left").fillna(0.0, [f"adj_{g}"])
        total = F.col("hist") + sum(F.col(f"adj_{g}") for g in PROFILE_GROUPS)
        return out.withColumn("prediction", total)

    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    held = predict(test)
    has_test = test.limit(1).count() > 0
    rmse = evaluator.evaluate(held) if has_test else None
    baseline = evaluator.evaluate(held.withColumn("prediction", F.col("last_quarter_spend"))) if has_test else None
    future = _history(sales, customers, last_q + 1)
    return predict(future).select(
        "customer_id",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_spend"),
        F.lit(rmse).cast("double").alias("holdout_rmse"),
        F.lit(baseline).cast("double").alias("baseline_rmse"),
    )
