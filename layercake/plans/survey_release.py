"""The salary survey made fit for comparison and for the public.

:func:`survey_standardized` reads salaries, currencies, countries and industries
however they are written. :func:`survey_public_release` hides the answers that
would tell who somebody is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layercake.functions.text import INNER_SPACE, strip_edge_space
from layercake.plans.survey import survey_data_transformed
from layercake.sources.feeds import read_survey

# Digits, alone or in groups of three after commas, with optional sign, point, exponent and k for thousands.
AMOUNT = r"[+-]?(?:(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[kK]?"
CURRENCY_SIGN = "[$£€¥]"
# Names of countries as they read without case, spaces and marks.
COUNTRY_NAMES = {
    "United States": ["us", "usa", "unitedstates", "unitedstatesofamerica", "america"],
    "United Kingdom": ["uk", "unitedkingdom", "greatbritain", "england", "scotland", "wales", "northernireland"],
}

# Answers that can identify a respondent, the most telling last.
IDENTIFYING = ["country", "gender", "age_range", "industry", "education_level", "total_years_experience", "us_state", "city"]


def salary_amount(text: Column) -> Column:
    """A salary as people write it ($85k, 59,500, 1e5) as a number; NULL if anything else is in the text."""
    bare = F.regexp_replace(text, INNER_SPACE, "")
    number = F.regexp_replace(bare, "[,kK$£€¥]", "").try_cast("double")
    thousands = F.when(F.contains(F.lower(bare), F.lit("k")), 1000).otherwise(1)
    return F.when(bare.rlike(f"^(?:{CURRENCY_SIGN}{AMOUNT}|{AMOUNT}{CURRENCY_SIGN}?)$"), number * thousands)


def reading(text: Column) -> Column:
    """The letters and digits of a text without case; NULL if it has none."""
    return F.nullif(F.lower(F.upper(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", ""))), F.lit(""))


def one_spelling(rows: DataFrame, column: str, names: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace ``column`` by one spelling for all texts that read the same.

    It is the most frequent one without edge white space, the lowest by code
    point among equals. Readings listed in ``names`` get the name given there.
    Texts are counted by spelling first, so a common answer is many rows in no step but the last join.
    """
    fixed = F.lit(None).cast("string")
    for name, readings in (names or {}).items():
        fixed = F.when(F.col("_reading").isin(readings), F.lit(name)).otherwise(fixed)
    keyed = rows.withColumn("_reading", reading(F.col(column))).withColumn("_fixed", fixed)
    # Readings with a name of their own don't look for a spelling.
    keyed = keyed.withColumn("_reading", F.when(F.col("_fixed").isNull(), F.col("_reading")))
    counted = keyed.where("_reading IS NOT NULL").groupBy("_reading", strip_edge_space(column).alias("spelling")).count()
    best = counted.groupBy("_reading").agg(F.min(F.struct(-F.col("count"), "spelling")).getField("spelling").alias("_spelling"))
    chosen = keyed.join(best, "_reading", "left").withColumn(column, F.coalesce("_fixed", "_spelling"))
    return chosen.select(*rows.columns)


def survey_standardized(responses: DataFrame) -> DataFrame:
    """Every response with its salary as a number and one spelling per currency, country and industry."""
    written = F.when(F.col("currency_choice") == "Other", F.col("currency_write_in")).otherwise(F.col("currency_choice"))
    rows = responses.select(
        "submitted_at", salary_amount(F.col("salary_text")).alias("annual_salary"),
        F.nullif(F.upper(strip_edge_space(written)), F.lit("")).alias("currency"),
        F.col("work_country").alias("country"), F.col("work_industry").alias("industry"),
    )
    return one_spelling(one_spelling(rows, "country", COUNTRY_NAMES), "industry")


def survey_public_release(responses: DataFrame, least: int = 5) -> DataFrame:
    """Salaries with as many identifying answers as at least ``least`` responses share.

    Responses alike in all eight answers are released with them if they are
    enough. The others are compared again without the last answer, and so on
    down to none; fewer than ``least`` that are left then are withheld. Exact
    repeats of a response count once.

    The steps run on one row per combination of answers. Combinations that are
    released already are spread over tasks by their own hash, so a task holds
    only what is still open under one shorter combination.
    """
    rows = survey_data_transformed(responses.distinct())
    groups = rows.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("_n")).withColumn("_kept", F.lit(None).cast("int"))
    own = F.when(F.col("_kept").isNotNull(), F.xxhash64(*IDENTIFYING))
    for k in range(len(IDENTIFYING), -1, -1):
        alike = F.sum("_n").over(Window.partitionBy(*IDENTIFYING[:k], own))
        groups = groups.withColumn("_alike", alike).withColumn(
            "_kept", F.coalesce("_kept", F.when(F.col("_alike") >= least, F.lit(k)))).drop("_alike")
    released = groups.where("_kept IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in IDENTIFYING], F.col("_kept").alias("answers_kept"))
    same = F.lit(True)
    for c in IDENTIFYING:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    shown = [F.when(F.col("answers_kept") > i, F.col(c)).alias(c) for i, c in enumerate(IDENTIFYING)]
    return rows.join(released, same).select(*shown, "answers_kept", "annual_salary", "currency")


def survey_standardized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_standardized(read_survey(spark, data_dir))


def survey_public_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_public_release(read_survey(spark, data_dir))
