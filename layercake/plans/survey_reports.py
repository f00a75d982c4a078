"""Reports over the salary survey, read whole from the response table.

Salaried rows are those whose salary text is a number (see
:func:`layercake.functions.coerce_text_number`). Exact medians, percentiles
and ranks use the skew-safe position operators, because one industry or
country can hold a large share of all responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number, to_day
from layercake.operators import group_aggregate
from layercake.operators.positions import percentiles_in_groups, rows_before
from layercake.plans.survey import SILVER_SOURCES, salaried, survey_data, survey_data_transformed
from layercake.sources.feeds import read_survey

# The options of the multi-select race question, exactly as worded.
RACE_OPTIONS = [
    "White",
    "Asian",
    "Black",
    "Hispanic, Latino or Spanish origin",
    "Middle Eastern or North African",
    "Indigenous",
    "Prefer to self-describe",
]
# Maximal runs of Unicode letters and digits.
WORD = r"[\p{L}\p{N}]+"


def salary_by(silver: DataFrame, key: str) -> DataFrame:
    """Mean salary (across currencies) and salaried responses per non-NULL ``key``."""
    return group_aggregate(salaried(silver), [key], average_salary=("salary", "mean"),
                           employee_count=("salary", "count"))


def salary_median_by_industry(silver: DataFrame) -> DataFrame:
    """Exact median salary and salaried responses per industry."""
    rows = salaried(silver).where(F.col("industry").isNotNull())
    return percentiles_in_groups(rows, ["industry"], "salary", {"median_salary": 0.5}, count_name="responses")


def salary_percentiles_by_country(silver: DataFrame) -> DataFrame:
    """Exact 25th, 50th and 75th salary percentiles per country of work."""
    rows = salaried(silver).where(F.col("country").isNotNull())
    return percentiles_in_groups(rows, ["country"], "salary", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                                 count_name="responses")


def salary_rank_in_industry(silver: DataFrame) -> DataFrame:
    """Share of the industry's salaried rows with a strictly smaller salary."""
    rows = salaried(silver).where(F.col("industry").isNotNull()).select("industry", "salary")
    placed = rows_before(rows, ["industry"], "salary", name="below")
    pct = F.when(F.col("group_rows") == 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("group_rows") - 1))
    return placed.select("industry", "salary", pct.alias("pct_rank"))


def salary_outliers_by_industry(silver: DataFrame) -> DataFrame:
    """Salaried rows outside 1.5 interquartile ranges of their industry (industries of 4+ rows)."""
    rows = salaried(silver).where(F.col("industry").isNotNull()).select("industry", "salary")
    quart = percentiles_in_groups(rows, ["industry"], "salary", {"q1": 0.25, "q3": 0.75}, count_name="n")
    fences = quart.where(F.col("n") >= 4).select(
        "industry",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    flagged = rows.join(fences, "industry")
    return flagged.where((F.col("salary") < F.col("low_fence")) | (F.col("salary") > F.col("high_fence")))


def approx_salary_median_by_industry(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per industry from a mergeable quantile sketch, with exact counts."""
    rows = salaried(silver).where(F.col("industry").isNotNull())
    return rows.groupBy("industry").agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("salary", 0.5, accuracy).alias("approx_median"),
    )


def gender_pay_by_industry(silver: DataFrame) -> DataFrame:
    """Mean salary of women and of men per industry, side by side, with the ratio."""
    rows = salaried(silver).where(F.col("industry").isNotNull() & F.col("gender").isin("Woman", "Man"))
    woman = F.when(F.col("gender") == "Woman", F.col("salary"))
    man = F.when(F.col("gender") == "Man", F.col("salary"))
    out = rows.groupBy("industry").agg(
        F.avg(woman).alias("woman_average"), F.count(woman).alias("woman_count"),
        F.avg(man).alias("man_average"), F.count(man).alias("man_count"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("man_average"), F.when(F.col("woman_average") != 0,
                                                                             F.col("woman_average"))))


def responses_per_day(responses: DataFrame) -> DataFrame:
    """Responses per submission date with a running total (one window row per day)."""
    daily = responses.groupBy(to_day("submitted_at").alias("survey_date")).agg(F.count(F.lit(1)).alias("responses"))
    running = Window.orderBy("survey_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_responses", F.sum("responses").over(running))


def race_option_counts(silver: DataFrame, options: list[str] = RACE_OPTIONS) -> DataFrame:
    """Responses choosing each race option as a whole comma-separated entry."""
    padded = F.concat(F.lit(", "), F.col("race"), F.lit(", "))
    counts = silver.agg(*[
        F.count(F.when(F.instr(padded, f", {opt}, ") > 0, 1)).alias(f"c{i}") for i, opt in enumerate(options)
    ])
    pairs = ", ".join(f"'{opt.replace(chr(39), chr(39) * 2)}', c{i}" for i, opt in enumerate(options))
    return counts.selectExpr(f"stack({len(options)}, {pairs}) AS (option, responses)")


def salary_parse_failures(silver: DataFrame) -> DataFrame:
    """Salary answers that are present but not numbers, by raw text."""
    failed = silver.where(F.col("annual_salary").isNotNull() & coerce_text_number("annual_salary").isNull())
    return failed.groupBy(F.col("annual_salary").alias("raw_value")).agg(F.count(F.lit(1)).alias("occurrences"))


def currency_mix_by_country(silver: DataFrame) -> DataFrame:
    """Responses per (country, currency) text pair, NULL forming its own group."""
    return silver.groupBy("country", "currency").agg(F.count(F.lit(1)).alias("responses"))


def job_title_word_counts(silver: DataFrame) -> DataFrame:
    """Word frequencies across job titles: total occurrences and titles containing the word."""
    words = F.regexp_extract_all(F.lower(F.col("job_title")), F.lit(WORD), 0)
    per_title = silver.where(F.col("job_title").isNotNull()).select(words.alias("w")).select(
        F.explode(F.transform(F.array_distinct("w"),
                              lambda x: F.struct(x.alias("word"), F.size(F.filter("w", lambda y: y == x)).alias("n"))))
        .alias("e")
    )
    return per_title.groupBy(F.col("e.word").alias("word")).agg(
        F.sum("e.n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("responses")
    )


def duplicate_submissions(responses: DataFrame) -> DataFrame:
    """Responses submitted two or more times, identical in every answer."""
    cols = [short for _, short, _ in SILVER_SOURCES]
    groups = responses.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return groups.select("submitted_at", "job_title", "salary_text", "copies")


# -- jobs over landing tables ----------------------------------------------
def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_data_transformed(survey_data(read_survey(spark, data_dir)))


def salary_median_by_industry_job(spark, data_dir):
    return salary_median_by_industry(_silver(spark, data_dir))


def salary_percentiles_by_country_job(spark, data_dir):
    return salary_percentiles_by_country(_silver(spark, data_dir))


def salary_by_experience_job(spark, data_dir):
    """Mean salary and salaried responses per band of overall work experience."""
    return salary_by(_silver(spark, data_dir), "total_years_experience")


def salary_by_education_job(spark, data_dir):
    """Mean salary and salaried responses per highest education level."""
    return salary_by(_silver(spark, data_dir), "education_level")


def salary_by_age_range_job(spark, data_dir):
    """Mean salary and salaried responses per age band."""
    return salary_by(_silver(spark, data_dir), "age_range")


def us_state_salary_summary_job(spark, data_dir):
    """Mean salary and salaried responses per answer to the U.S. state question (multi-state answers kept whole)."""
    return salary_by(_silver(spark, data_dir), "us_state")


def gender_pay_by_industry_job(spark, data_dir):
    return gender_pay_by_industry(_silver(spark, data_dir))


def salary_rank_in_industry_job(spark, data_dir):
    return salary_rank_in_industry(_silver(spark, data_dir))


def salary_outliers_by_industry_job(spark, data_dir):
    return salary_outliers_by_industry(_silver(spark, data_dir))


def approx_salary_median_by_industry_job(spark, data_dir):
    return approx_salary_median_by_industry(_silver(spark, data_dir))


def responses_per_day_job(spark, data_dir):
    return responses_per_day(read_survey(spark, data_dir))


def race_option_counts_job(spark, data_dir):
    return race_option_counts(_silver(spark, data_dir))


def salary_parse_failures_job(spark, data_dir):
    return salary_parse_failures(_silver(spark, data_dir))


def currency_mix_by_country_job(spark, data_dir):
    return currency_mix_by_country(_silver(spark, data_dir))


def job_title_word_counts_job(spark, data_dir):
    return job_title_word_counts(_silver(spark, data_dir))


def duplicate_submissions_job(spark, data_dir):
    return duplicate_submissions(read_survey(spark, data_dir))
