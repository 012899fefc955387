"""Survey reports: form dictionaries, flattened answers, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.operators import surveys as SV
from tripscope.plans.context import Inputs
from tripscope.sources.tables import Tables


def survey_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions of each trip survey form, keyed by answer name."""
    return SV.survey_questions(Tables(spark, data_dir).survey_forms)


def survey_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared option dictionary: code -> display text."""
    return SV.survey_options(Tables(spark, data_dir).survey_forms)


def survey_answers(spark: SparkSession, data_dir: str, inputs: Inputs | None = None,
                   per_survey_options: bool = False) -> DataFrame:
    """One translated answer per survey response and question."""
    inp = inputs or Inputs(spark, data_dir)
    responses = SV.survey_responses_raw(inp.tables.trips, dedup=not inp.loaded_trips, users=inp.users)
    return SV.survey_answers(inp.joined_rows, inp.tables.survey_forms, responses, per_survey_options).select(
        "trip_id", "user_id", "survey_name", "question", "answer", "answer_text")


def survey_responses(spark: SparkSession, data_dir: str, keep_combinations: bool = False,
                     inputs: Inputs | None = None, per_survey_options: bool = False) -> DataFrame:
    """Per period, survey and question: the distribution of answers.  With
    ``per_survey_options`` each survey's answers are translated and ordered by
    its own options; ``keep_combinations`` keeps multi-answer combinations."""
    inp = inputs or Inputs(spark, data_dir)
    forms = inp.tables.survey_forms
    responses = SV.survey_responses_raw(inp.tables.trips, dedup=not inp.loaded_trips, users=inp.users)
    answers = SV.survey_answers(inp.joined_rows, forms, responses, per_survey_options)
    return SV.answer_distribution(answers, responses, SV.survey_questions(forms),
                                  SV.survey_options(forms, per_survey_options), keep_combinations)
