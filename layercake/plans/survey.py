"""Salary survey: bronze, silver and gold tables, and the refresh job.

bronze_layer.survey_data                every worksheet row, unchanged
silver_layer.survey_data_transformed    short column names, submission date
gold_layer.industry_salary_summary      mean salary and responses per industry
gold_layer.country_salary_summary       mean salary and responses per country
gold_layer.gender_salary_summary        mean salary and responses per gender
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions import coerce_text_number, to_day
from layercake.operators import group_aggregate, literal_column, quote, resolve_long_headers
from layercake.sources.feeds import read_survey
from layercake.plans.refresh import RefreshJob
from layercake.sources.layers import LayerStore, sql_query_source

# Silver column names, in order, each with the landing-table column it reads
# and the worksheet question it answers. Long questions are known only by
# their first 63 bytes, as a database identifier cuts them.
SILVER_SOURCES = [
    ("survey_date", "submitted_at", "Timestamp"),
    ("age_range", "age_band", "How old are you?"),
    ("industry", "work_industry", "What industry do you work in?"),
    ("job_title", "job_title", "Job title"),
    ("job_title_context", "job_title_note",
     "If your job title needs additional context, please clarify here"),
    ("annual_salary", "salary_text", "What is your annual salary? (You'll indicate the currency in a "),
    ("additional_compensation", "extra_pay_text",
     "How much additional monetary compensation do you get, if any (f"),
    ("currency", "currency_choice", "Please indicate the currency"),
    ("other_currency", "currency_write_in", 'If "Other," please indicate the currency here:'),
    ("income_context", "income_note", "If your income needs additional context, please provide it here"),
    ("country", "work_country", "What country do you work in?"),
    ("us_state", "work_state", "If you're in the U.S., what state do you work in?"),
    ("city", "work_city", "What city do you work in?"),
    ("total_years_experience", "years_overall",
     "How many years of professional work experience do you have over"),
    ("field_years_experience", "years_in_field",
     "How many years of professional work experience do you have in y"),
    ("education_level", "education", "What is your highest level of education completed?"),
    ("gender", "gender", "What is your gender?"),
    ("race", "race", "What is your race? (Choose all that apply.)"),
]
SILVER_COLUMNS = [s for s, _, _ in SILVER_SOURCES]
# The question text that the literal mode writes into other_currency.
OTHER_CURRENCY_QUESTION = 'If "Other," please indicate the currency here:'


def survey_data(responses: DataFrame) -> DataFrame:
    """Bronze: every worksheet row with its original columns, unchanged."""
    return responses


def resolve_survey_headers(columns: Iterable[str]) -> list[tuple[str, str]]:
    """(silver column, input column) for each silver column.

    A column is found by its landing-table name or by its worksheet question
    (compared on the first 63 bytes). A missing column raises KeyError.
    """
    cols = list(columns)
    out = []
    for silver, short, question in SILVER_SOURCES:
        if short in cols:
            out.append((silver, short))
            continue
        try:
            out.append((silver, resolve_long_headers(cols, question)))
        except KeyError as err:
            raise KeyError(f"no input column for {silver!r} ({short!r} or {question!r})") from err
    return out


def survey_header_resolution(spark: SparkSession, bronze: DataFrame) -> DataFrame:
    """One row per silver column naming the input column it reads."""
    return spark.createDataFrame(
        resolve_survey_headers(bronze.columns), "silver_column string, source_column string"
    )


def survey_data_transformed(
    bronze: DataFrame, other_currency_literal: bool = False, keep: list[str] | None = None
) -> DataFrame:
    """Silver: short names and the submission date; text left as it is.

    ``other_currency_literal=True`` writes the currency question text into
    other_currency on every row instead of the answer, reproducing an old
    quoting mistake for callers that depend on it. Input columns named in
    ``keep`` are carried along after the silver columns.
    """
    cols = []
    for silver, source in resolve_survey_headers(bronze.columns):
        if silver == "survey_date":
            cols.append(to_day(F.col(quote(source))).alias(silver))
        elif silver == "other_currency" and other_currency_literal:
            cols.append(literal_column(OTHER_CURRENCY_QUESTION, silver))
        else:
            cols.append(F.col(quote(source)).alias(silver))
    cols.extend(F.col(quote(k)) for k in keep or [])
    return bronze.select(*cols)


def salaried(silver: DataFrame) -> DataFrame:
    """Rows whose salary text is a number, with ``salary`` as double."""
    return silver.withColumn("salary", coerce_text_number("annual_salary")).where(
        F.col("salary").isNotNull()
    )


def salary_summary(silver: DataFrame, key: str) -> DataFrame:
    """Mean salary and salaried responses per non-NULL ``key`` (across currencies)."""
    return group_aggregate(
        salaried(silver), [key], average_salary=("salary", "mean"), employee_count=("salary", "count")
    )


def industry_salary_summary(silver: DataFrame) -> DataFrame:
    return salary_summary(silver, "industry")


def country_salary_summary(silver: DataFrame) -> DataFrame:
    return salary_summary(silver, "country")


def gender_salary_summary(silver: DataFrame) -> DataFrame:
    return salary_summary(silver, "gender")


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "industry_salary_summary": industry_salary_summary,
    "country_salary_summary": country_salary_summary,
    "gender_salary_summary": gender_salary_summary,
}

SURVEY_STAGES = ("1", "2", "3")


class SurveyJob(RefreshJob):
    """Rebuild the five survey tables: stage 1 bronze, 2 silver, 3 gold.

    Any stage failure -- silver included -- stops the later stages, so gold
    is never built from stale silver. See :class:`RefreshJob`.
    """

    name = "survey"
    stage_groups = (("1",), ("2",), ("3",))

    def __init__(self, store: LayerStore, responses: DataFrame, run_id: str | None = None,
                 bronze: str = "bronze_layer", silver: str = "silver_layer", gold: str = "gold_layer",
                 other_currency_literal: bool = False):
        for layer in (bronze, silver, gold):
            store.check_layer(layer)
        super().__init__(store, run_id)
        self.responses = responses
        self.bronze, self.silver, self.gold = bronze, silver, gold
        self.literal = other_currency_literal
        self.tables = {
            "1": [(bronze, "survey_data")],
            "2": [(silver, "survey_data_transformed")],
            "3": [(gold, name) for name in GOLD_TABLES],
        }

    def build(self, table: str) -> DataFrame:
        if table == "survey_data":
            return survey_data(self.responses)
        if table == "survey_data_transformed":
            return survey_data_transformed(self.store.table(self.bronze, "survey_data"), self.literal)
        return GOLD_TABLES[table](self.store.table(self.silver, "survey_data_transformed"))


# -- jobs over landing tables ----------------------------------------------
def _silver(spark: SparkSession, data_dir: str, literal: bool = False) -> DataFrame:
    return survey_data_transformed(survey_data(read_survey(spark, data_dir)), literal)


def _write_and_read(spark: SparkSession, df: DataFrame, layer: str, table: str) -> DataFrame:
    store = LayerStore(spark)
    store.replace(df, layer, table)
    return store.table(layer, table)


def survey_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze_layer.survey_data and return it."""
    return _write_and_read(spark, survey_data(read_survey(spark, data_dir)), "bronze_layer", "survey_data")


def survey_data_transformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver_layer.survey_data_transformed and return it."""
    return _write_and_read(spark, _silver(spark, data_dir), "silver_layer", "survey_data_transformed")


def survey_transformed_literal_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver in literal mode (question text in other_currency); not written."""
    return _silver(spark, data_dir, literal=True)


def survey_header_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_header_resolution(spark, read_survey(spark, data_dir))


def _gold_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _write_and_read(spark, GOLD_TABLES[table](_silver(spark, data_dir)), "gold_layer", table)

    job.__name__ = f"{table}_job"
    job.__doc__ = f"Write gold_layer.{table} from the survey responses and return it."
    return job


industry_salary_summary_job = _gold_job("industry_salary_summary")
country_salary_summary_job = _gold_job("country_salary_summary")
gender_salary_summary_job = _gold_job("gender_salary_summary")


def survey_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole survey job once into the session's layer namespaces."""
    return SurveyJob(LayerStore(spark), read_survey(spark, data_dir)).run()


def survey_refresh_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stages 1 and 2, stop, then restart the same run to completion."""
    store = LayerStore(spark)
    responses = read_survey(spark, data_dir)
    first = SurveyJob(store, responses)
    first.run(["1", "2"])
    return SurveyJob(store, responses, run_id=first.run_id).run()


# Answers of each day by industry, as SQL text over the layer tables.
ANSWERS_BY_DAY_SQL = """
SELECT survey_date, industry, count(*) AS answers, count(annual_salary) AS with_salary
FROM silver_layer.survey_data_transformed
GROUP BY survey_date, industry
"""


def sql_query_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land bronze and silver survey tables, then count answers by day and industry with SQL text."""
    SurveyJob(LayerStore(spark), read_survey(spark, data_dir)).run(["1", "2"])
    return sql_query_source(spark, ANSWERS_BY_DAY_SQL)
