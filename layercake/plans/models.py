"""Models: customer segments, product recommendations and a salary model.

All three train with Spark ML on executors; the driver only sees model
parameters (four centroids, factor matrices stay distributed, one
coefficient vector).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.carts import customer_sales_summary, enriched_from_feeds, gold_input
from layercake.plans.survey import salaried, survey_data, survey_data_transformed

__all__ = ["salaried"]
from layercake.sources.feeds import read_carts, read_survey, read_users


def _nearest(centers: list[tuple[float, float]]):
    dist = [(F.col("x1") - a) ** 2 + (F.col("x2") - b) ** 2 for a, b in centers]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        best = F.when(dist[i] < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, dist[i])
    return best


def customer_segments_kmeans(enriched: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four customer segments by ln(1 + spend) and ln(1 + carts), at a k-means fixed point.

    Spark ML's k-means picks the starting centroids (k-means||); Lloyd rounds
    then continue until no row changes segment, so every centroid is the mean of
    its rows and the nearest to each of them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    summary = customer_sales_summary(enriched)
    rows = summary.where(
        (F.col("total_spent") >= 0) & ~F.isnan("total_spent") & (F.col("total_spent") < float("inf"))
    ).select("userId", "customer_name", "country", F.log1p("total_spent").alias("x1"),
             F.log1p(F.col("total_orders").cast("double")).alias("x2")).cache()
    vec = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, tol=0.0, maxIter=100).fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    centers += [centers[-1]] * (k - len(centers))
    while True:
        assigned = rows.withColumn("segment", _nearest(centers))
        means = assigned.groupBy("segment").agg(F.avg("x1").alias("m1"), F.avg("x2").alias("m2")).collect()
        new = list(centers)
        for r in means:
            new[r.segment] = (float(r.m1), float(r.m2))
        empty = sorted(set(range(k)) - {r.segment for r in means})
        if empty:
            # an empty segment restarts at the row farthest from its own centroid (a top-1, not a sort)
            own = F.lit(0.0)
            for i, (a, b) in enumerate(new):
                own = F.when(F.col("segment") == i, (F.col("x1") - a) ** 2 + (F.col("x2") - b) ** 2).otherwise(own)
            far = assigned.select("x1", "x2", own.alias("d")).orderBy(F.desc("d")).first()
            if far is None or far.d == 0:  # fewer different rows than segments
                break
            new[empty[0]] = (float(far.x1), float(far.x2))
        elif assigned.where(F.col("segment") != _nearest(new)).isEmpty():
            break
        centers = new
    return rows.withColumn("segment", _nearest(centers).cast("int"))


def _numbers_of(prefs: DataFrame, column: str) -> DataFrame | None:
    """The ids in ``column`` with a ``number`` each, counted up in their order; None if all ids fit 32 bits themselves.

    ALS takes ids of 32 bits only, the feeds have 64.
    """
    low, high = prefs.agg(F.min(column), F.max(column)).first()
    if low is None or (low >= -(2**31) and high < 2**31):
        return None
    ids = prefs.select(column).distinct().orderBy(column).rdd.map(lambda row: row[0]).zipWithIndex()
    return prefs.sparkSession.createDataFrame(ids, f"{column} long, number int").cache()


def product_recommendations(enriched: DataFrame, k: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Top ``k`` products per customer by implicit-feedback ALS over purchased units.

    Confidence is the number of distinct carts in which the customer bought
    the product; products already bought may be recommended again (repeat
    purchases are common in carts).
    """
    from pyspark.ml.recommendation import ALS

    events = gold_input(enriched).where(F.col("userId").isNotNull() & F.col("product_id").isNotNull())
    prefs = events.groupBy("userId", "product_id").agg(F.count_distinct("cart_id").cast("float").alias("carts")).cache()
    numbers = {c: ids for c in ("userId", "product_id") if (ids := _numbers_of(prefs, c)) is not None}
    ratings = prefs
    for c, ids in numbers.items():
        ratings = ratings.join(ids, c).drop(c).withColumnRenamed("number", c)
    als = ALS(userCol="userId", itemCol="product_id", ratingCol="carts", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    prefs.unpersist()
    recs = model.recommendForAllUsers(k).select("userId", F.posexplode("recommendations").alias("pos", "rec")).select(
        "userId", F.col("rec.product_id").alias("product_id"), F.col("rec.rating").cast("double").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )
    for c, ids in numbers.items():
        recs = recs.withColumnRenamed(c, "number").join(ids, "number").drop("number")
    return recs.select(F.col("userId").cast("long"), F.col("product_id").cast("long"), "score", "rank")


SALARY_FEATURES = ["industry", "country", "us_state", "age_range", "total_years_experience",
                   "field_years_experience", "education_level", "gender"]


def _encode(train: DataFrame, rows: DataFrame, mean: float, shrink: float, folds: int | None = None) -> DataFrame:
    """Replace each feature by its category's shrunk mean deviation of ln(salary) in ``train``.

    dev(c) = n_c / (n_c + shrink) * (mean_c - mean); unseen categories get 0.
    With ``folds`` the rows are the training rows themselves and each row's
    deviation leaves its own fold out, so the model is fitted on encodings it
    did not see the labels of. Encoding tables have one row per category (and
    fold) and are joined on it.
    """
    out = rows
    for c in SALARY_FEATURES:
        if folds is None:
            enc = train.groupBy(c).agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
            keys = [c]
        else:
            whole = train.groupBy(c).agg(F.sum("label").alias("_ts"), F.count(F.lit(1)).alias("_tn"))
            part = train.groupBy(c, "_fold").agg(F.sum("label").alias("_fs"), F.count(F.lit(1)).alias("_fn"))
            enc = part.join(whole, c).select(c, "_fold", (F.col("_ts") - F.col("_fs")).alias("_s"),
                                             (F.col("_tn") - F.col("_fn")).alias("_n"))
            keys = [c, "_fold"]
        dev = F.when(F.col("_n") > 0, F.col("_n") / (F.col("_n") + shrink) * (F.col("_s") / F.col("_n") - mean))
        out = out.join(enc.select(*keys, dev.alias(f"{c}_dev")), keys, "left").fillna(0.0, subset=[f"{c}_dev"])
    return out


def salary_model(silver: DataFrame, train_until: date = date(2026, 4, 29),
                 low: float = 10000.0, high: float = 1000000.0, shrink: float = 20.0) -> DataFrame:
    """Predict USD salaries from survey answers: trained on early responses, scored on later ones.

    Each answer becomes the shrunk mean deviation of ln(salary) for its
    category in the training rows (NULL is its own category); a linear model
    over those eight numbers predicts ln(salary). Few parameters keep a weak,
    noisy signal from being overfitted.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = salaried(silver).where((F.col("currency") == "USD") & F.col("salary").between(low, high))
    rows = rows.withColumns({c: F.coalesce(F.col(c), F.lit("(missing)")) for c in SALARY_FEATURES})
    rows = rows.withColumn("label", F.log("salary"))
    # Folds follow the row's content, so a recomputed partition lands in the same fold and
    # repeated responses share one (neither sees the other's label in its encoding).
    content = [c for c in rows.columns if c != "label"]
    train = rows.where(F.col("survey_date") <= F.lit(train_until)).withColumn(
        "_fold", F.pmod(F.xxhash64(*content), F.lit(5))
    ).cache()
    test = rows.where(F.col("survey_date") > F.lit(train_until))
    mean = train.agg(F.avg("label")).first()[0]
    if mean is None:
        return test.select("submitted_at", "salary", F.lit(None).cast("double").alias("predicted_salary"))
    assemble = VectorAssembler(inputCols=[f"{c}_dev" for c in SALARY_FEATURES], outputCol="features")
    fitted = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        assemble.transform(_encode(train, train, mean, shrink, folds=5)))
    scored = fitted.transform(assemble.transform(_encode(train, test, mean, shrink)))
    return scored.select("submitted_at", "salary", F.exp("prediction").alias("predicted_salary"))


def customer_segments_kmeans_job(spark, data_dir):
    return customer_segments_kmeans(enriched_from_feeds(read_users(spark, data_dir), read_carts(spark, data_dir)))


def product_recommendations_job(spark, data_dir):
    return product_recommendations(enriched_from_feeds(read_users(spark, data_dir), read_carts(spark, data_dir)))


def salary_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = survey_data_transformed(survey_data(read_survey(spark, data_dir)), keep=["submitted_at"])
    return salary_model(silver)
