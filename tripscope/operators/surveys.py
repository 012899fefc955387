"""Trip surveys: questions and answer options from the XForm documents,
flattened answers, and answer distributions.

The forms are a handful of XML documents; they are parsed inside Spark tasks
with the standard library's ElementTree (``mapInPandas``), one form per row.
The responses, which grow with the trips, are flattened by one Arrow batch
function and otherwise handled with built-in functions.
"""

from __future__ import annotations

import json
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.scalars import map_value, period_of

# The form parser runs in Python tasks; ship this module's functions by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_SURVEY = "UserProfileSurvey"
# A decimal number; a cast alone would also read '4d' or 'NaN' as one.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NODES_SCHEMA = ("survey_name string, ordinal int, node_kind string, idx int, "
                 "name string, text string")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _text(el: ET.Element | None) -> str | None:
    return None if el is None else "".join(el.itertext())


def _form_nodes(survey_name: str, ordinal: int, xml: str) -> list[tuple]:
    """Questions and option definitions of one form, in document order."""
    root = ET.fromstring(xml)
    parent = {child: p for p in root.iter() for child in p}
    out = []
    for idx, el in enumerate(root.iter()):
        if _local(el.tag) != "label":
            continue
        par = parent.get(el)
        if par is None:
            continue
        ptag = _local(par.tag)
        if ptag == "item":
            first = {}
            for child in par:
                first.setdefault(_local(child.tag), child)
            code_el = first.get("value", first.get("name"))
            if code_el is None:
                continue
            code = _text(code_el)
            label = _text(el)
            grand = parent.get(par)
            likert = grand is not None and grand.get("appearance") == "likert"
            if likert:
                text = code if label == "-" else f"{label} ({code})"
            else:
                text = label
            out.append((survey_name, ordinal, "option", idx, code, text))
        elif par.get("ref") and ptag != "input" and par.get("appearance") != "label":
            out.append((survey_name, ordinal, "question", idx, par.get("ref").split("/")[-1], _text(el)))
    return out


def _parse_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["survey_name", "ordinal", "node_kind", "idx", "name", "text"]
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            rows.extend(_form_nodes(r.survey_name, int(r.ordinal), r.xml))
        yield pd.DataFrame(rows, columns=cols)


def form_nodes(survey_forms: DataFrame) -> DataFrame:
    """Questions and option definitions of every form (one row each)."""
    return survey_forms.select("survey_name", "ordinal", "xml").mapInPandas(_parse_forms, _NODES_SCHEMA)


def survey_questions(survey_forms: DataFrame) -> DataFrame:
    """Per survey (except the profile survey) and question key: the question
    text (a later label of the same key wins) at its first position."""
    q = form_nodes(survey_forms.filter(F.col("survey_name") != PROFILE_SURVEY)).filter(
        F.col("node_kind") == "question")
    per = (q.groupBy("survey_name", F.col("name").alias("question"))
           .agg(F.max_by("text", "idx").alias("text"), F.min("idx").alias("_first")))
    w = Window.partitionBy("survey_name").orderBy("_first")
    return per.select("survey_name", "question", "text", (F.row_number().over(w) - 1).alias("position"))


def survey_options(survey_forms: DataFrame, per_survey: bool = False) -> DataFrame:
    """Option code -> display text over all forms; the first definition (form
    ordinal, then document order) wins.  ``position`` is its 0-based rank.

    Codes are shared across surveys unless ``per_survey``, which keeps each
    survey's own definitions (an extra ``survey_name`` column)."""
    o = form_nodes(survey_forms).filter(F.col("node_kind") == "option")
    keys = ["survey_name"] if per_survey else []
    first = (o.groupBy(*keys, F.col("name").alias("code"))
             .agg(F.min_by("text", F.struct("ordinal", "idx")).alias("text"),
                  F.min(F.struct("ordinal", "idx")).alias("_first")))
    # the option dictionary is bounded by the forms, so one ordered window is fine
    w = Window.partitionBy(*keys).orderBy("_first")
    return first.select(*keys, "code", "text", (F.row_number().over(w) - 1).alias("position"))


def survey_responses_raw(participant_rows: DataFrame, dedup: bool = False,
                         users: DataFrame | None = None) -> DataFrame:
    """Participant trips whose survey input parses as JSON, with the survey
    name and the JSON text of the response.
    With ``dedup`` repeated trip rows are dropped here, after the survey text
    is taken out of the trip, so the rest of the trip is not shuffled; with
    ``users`` the trips are restricted to those users at that point too."""
    t = map_value("user_input", "trip_user_input")
    df = (participant_rows.select("trip_id", "user_id", "year", "month", t.alias("_t"))
          .filter(F.col("_t").isNotNull() & F.try_parse_json("_t").isNotNull()))
    if users is not None:
        df = df.join(users.select("user_id"), "user_id")
    if dedup:
        df = df.dropDuplicates(["trip_id"])
    return df.select("trip_id", "user_id", "year", "month",
                     F.get_json_object("_t", "$.data.name").alias("survey_name"),
                     F.get_json_object("_t", "$.data.jsonDocResponse").alias("_roots"))


def _leaves(documents: pd.Series) -> pd.Series:
    """The non-null scalars below the first root of each response, at any depth."""
    def text(v) -> str:
        return ("true" if v else "false") if isinstance(v, bool) else v

    def leaves(document: str | None) -> list[dict]:
        roots = json.loads(document, parse_int=str, parse_float=str) if document else None
        if not isinstance(roots, dict) or not roots:
            return []
        found, left = [], [([], None, next(iter(roots.values())))]
        while left:
            path, name, v = left.pop()
            if isinstance(v, dict):
                left += [(path + [i], k, x) for i, (k, x) in enumerate(v.items())]
            elif isinstance(v, list):
                left += [(path + [i], name, x) for i, x in enumerate(v)]
            elif v is not None:
                found.append({"path": path, "name": name, "value": text(v)})
        return found

    return documents.map(leaves)


def flatten_answers(responses: DataFrame) -> DataFrame:
    """One row per non-null scalar leaf of each response: its name (last path
    segment), its value and its position path (document order).

    What is a container is decided by the JSON, not by how a text looks: an answer
    such as ``[none]`` stays one answer.  Arrays give their elements the array's
    name.  Groups may nest to any depth, which built-in functions cannot follow;
    one Arrow batch function walks them.
    """
    base = ["trip_id", "user_id", "year", "month", "survey_name"]
    leaves = F.pandas_udf(_leaves, "array<struct<path: array<int>, name: string, value: string>>")
    return (responses.select(*base, F.explode(leaves("_roots")).alias("n"))
            .select(*base, "n.path", "n.name", "n.value"))


def merge_answers(leaves: DataFrame) -> DataFrame:
    """Join answers sharing a name within one response with ';' in document
    order; empty answers are dropped."""
    merged = (leaves.groupBy("trip_id", "user_id", "year", "month", "survey_name", F.col("name").alias("question"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("path", "value"))),
                                            lambda s: s["value"]), ";").alias("answer")))
    return merged.filter(F.col("answer") != "")


def translate_answers(answers: DataFrame, options: DataFrame) -> DataFrame:
    """answer_text: each space-separated token through the option dictionary,
    first by its integer form ('5.0' -> '5'), else as written, joined with
    newlines; the raw answer when any token has no option."""
    per_survey = "survey_name" in options.columns
    keys = ["survey_name"] if per_survey else []
    cols = answers.columns
    toks = answers.select(*cols, F.posexplode(F.split("answer", " ", -1)).alias("i", "tok"))
    as_int = F.when(F.col("tok").rlike(NUMBER), F.col("tok").try_cast("double").try_cast("bigint").cast("string"))
    opts = options.select(*keys, "code", "text")
    by_int = opts.select(*[F.col(k).alias("_is") for k in keys],
                                           F.col("code").alias("_ic"), F.col("text").alias("_it"))
    by_raw = opts.select(*[F.col(k).alias("_rs") for k in keys],
                                           F.col("code").alias("_rc"), F.col("text").alias("_rt"))
    on_int = F.col("_int") == F.col("_ic")
    on_raw = F.col("tok") == F.col("_rc")
    if per_survey:
        on_int = on_int & (F.col("survey_name") == F.col("_is"))
        on_raw = on_raw & (F.col("survey_name") == F.col("_rs"))
    looked = (toks.withColumn("_int", as_int)
              .join(by_int, on_int, "left")
              .join(by_raw, on_raw, "left")
              .withColumn("_txt", F.coalesce("_it", "_rt")))
    # regroup the tokens of each answer (the answer's own columns ride along,
    # so no join back is needed)
    joined = (looked.groupBy(*cols)
              .agg(F.count_if(F.col("_txt").isNull()).alias("_missing"),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("i", "_txt"))),
                                            lambda s: s["_txt"]), "\n").alias("_text")))
    return (joined
            .withColumn("answer_text", F.when(F.col("_missing") == 0, F.col("_text")).otherwise(F.col("answer")))
            .drop("_missing", "_text"))


def survey_answers(participant_rows: DataFrame, survey_forms: DataFrame,
                   responses: DataFrame | None = None, per_survey_options: bool = False) -> DataFrame:
    """One translated answer per response and question (with year and month).
    ``responses`` (from ``survey_responses_raw``) may be passed to share it;
    ``per_survey_options`` translates with each survey's own options."""
    raw = responses if responses is not None else survey_responses_raw(participant_rows)
    answers = merge_answers(flatten_answers(raw))
    return translate_answers(answers, survey_options(survey_forms, per_survey_options))


def answer_distribution(answers: DataFrame, responses: DataFrame, questions: DataFrame,
                        options: DataFrame, keep_combinations: bool = False) -> DataFrame:
    """Per period, survey and question: counts of answers equal to an option
    text, percents and folded rows, with response and user counts.

    Multi-answer combinations and untranslated answers are dropped unless
    ``keep_combinations``, which keeps every answer (position NULL when it is
    not an option)."""
    from tripscope.operators.periods import period_sums
    from tripscope.operators.shares import share_rows
    per_survey = "survey_name" in options.columns
    keys = ["survey_name"] if per_survey else []
    texts = options.groupBy(*keys, F.col("text").alias("label")).agg(F.min("position").alias("position"))
    qs = questions.select("survey_name", "question")
    a = answers.join(qs, ["survey_name", "question"])
    if keep_combinations:
        a = a.withColumn("label", F.col("answer_text"))
    else:
        known = texts.select(*keys, F.col("label").alias("answer_text"))
        a = a.join(known, [*keys, "answer_text"], "left_semi").withColumn("label", F.col("answer_text"))
    totals = period_sums(a, ["survey_name", "question", "label"], {"value": F.count("*")})
    shares = share_rows(totals, ["period", "survey_name", "question"], F.lit("other"))
    counts = (responses.withColumn("_p", F.explode(F.array(period_of("year", "month"), F.lit("all"))))
              .groupBy(F.col("_p").alias("period"), "survey_name")
              .agg(F.count_distinct("trip_id").alias("responses"), F.count_distinct("user_id").alias("users")))
    return (shares.join(texts, [*keys, "label"], "left").join(counts, ["period", "survey_name"], "left")
            .select("period", "survey_name", "question", "folded", "label", "position", "value", "percent",
                    "responses", "users"))
