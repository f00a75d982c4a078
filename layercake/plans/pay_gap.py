"""Pay of each gender relative to men, raw and allowing for industry, experience and education."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.plans.survey import salaried, survey_data, survey_data_transformed
from layercake.sources.feeds import read_survey

CHOICES = ["gender", "total_years_experience", "education_level"]


def adjusted_gender_pay_gap(silver: DataFrame, low: float = 10_000.0, high: float = 1_000_000.0) -> DataFrame:
    """Ratio of each gender's pay in USD to that of 'Man', raw and by least squares on ln(salary).

    The fit has an effect per gender, industry, experience band and education level.
    Industries are free text and may be many, so Spark takes their effects out: it sums
    products of deviations from each industry's means. The driver solves what is left, one
    equation per choice of the three other questions. A difference that the rows do not
    determine is NULL, and so are all ratios when nobody answered 'Man'.
    """
    rows = salaried(silver).where((F.col("currency") == "USD") & F.col("salary").between(low, high) & F.col("gender").isNotNull())
    answer = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit(""))
    cells = rows.groupBy(answer("industry").alias("industry"), *[answer(c).alias(c) for c in CHOICES]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log("salary")).alias("y"))
    terms = F.array(*[F.concat(F.lit(f"{c}"), F.col(c)) for c in CHOICES])
    cells = cells.withColumn("terms", terms)
    industries = cells.groupBy("industry").agg(F.sum("n").alias("all_n"), F.sum("y").alias("all_y"))
    per_term = cells.withColumn("a", F.explode("terms")).groupBy("industry", "a").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))

    # Sums of products: over the rows, less what the industries' means explain.
    together = cells.select(F.explode("terms").alias("a"), "terms", "n").select("a", F.explode("terms").alias("b"), F.col("n").cast("double").alias("v"))
    by_industry = per_term.join(industries, "industry")
    other = per_term.select("industry", F.col("a").alias("b"), F.col("n").alias("m"))
    explained = by_industry.join(other, "industry").select("a", "b", (-F.col("n") * F.col("m") / F.col("all_n")).alias("v"))
    products = together.unionByName(explained).groupBy("a", "b").agg(F.sum("v").alias("v")).collect()
    sums = by_industry.groupBy("a").agg(
        F.sum("n").alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") - F.col("n") * F.col("all_y") / F.col("all_n")).alias("v")
    ).collect()

    place = {r.a: k for k, r in enumerate(sums)}
    size = np.sqrt([r.n for r in sums])
    matrix = np.zeros((len(sums), len(sums)))
    for r in products:
        matrix[place[r.a], place[r.b]] = r.v / size[place[r.a]] / size[place[r.b]]
    values, vectors = np.linalg.eigh(matrix) if sums else (np.zeros(0), matrix)
    free = vectors[:, values < 1e-9]
    solid = vectors[:, values >= 1e-9]
    effects = solid @ (solid.T @ (np.array([r.v for r in sums]) / size) / values[values >= 1e-9]) / size

    genders = {r.a.removeprefix("gender="): r for r in sums if r.a.startswith("gender=")}
    man = genders.get("Man")
    out = []
    for gender, r in genders.items():
        raw = adjusted = None
        if man is not None:
            raw = float(np.exp(r.y / r.n - man.y / man.n))
            difference = np.zeros(len(sums))
            difference[place[r.a]] += 1 / size[place[r.a]]
            difference[place[man.a]] -= 1 / size[place[man.a]]
            if np.linalg.norm(free.T @ difference) <= 1e-6 * np.linalg.norm(difference):
                adjusted = float(np.exp(effects[place[r.a]] - effects[place[man.a]]))
        out.append((gender, r.n, raw, adjusted))
    return silver.sparkSession.createDataFrame(out, "gender string, responses bigint, raw_ratio double, adjusted_ratio double")


def adjusted_gender_pay_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_gender_pay_gap(survey_data_transformed(survey_data(read_survey(spark, data_dir))))
