"""Survey forms, flattening and translation on hand-built inputs (made up for the tests)."""

import json

from tests import builders as B
from tripscope.operators import participants as P
from tripscope.operators import surveys as SV

FORM = """<h:html xmlns="http://www.w3.org/2002/xforms" xmlns:h="http://www.w3.org/1999/xhtml">
  <h:head><instance><item><name>cost</name><label>Cheaper</label></item></instance></h:head>
  <h:body>
    <select1 ref="/root/ride/comfort" appearance="likert"><label>How comfortable?</label>
      <item><label>-</label><value>3</value></item>
      <item><label>Very</label><value>5</value></item></select1>
    <select ref="/root/ride/reasons"><label>Why this mode?</label>
      <item><label>Ignored repeat</label><value>cost</value></item>
      <item><label>Faster</label><value>time</value></item></select>
    <select1 ref="/root/header" appearance="label"><label>Not a question</label></select1>
    <input ref="/root/note"><label>Free text</label></input>
  </h:body>
</h:html>"""

PROFILE = """<h:html xmlns="http://www.w3.org/2002/xforms" xmlns:h="http://www.w3.org/1999/xhtml"><h:body>
<select1 ref="/p/age"><label>Age</label><item><label>Young</label><value>y</value></item></select1>
</h:body></h:html>"""


def _forms(spark):
    return B.table(spark, "survey_forms", [("TripSurvey", 0, FORM), ("UserProfileSurvey", 1, PROFILE)])


def test_questions_and_options(spark):
    forms = _forms(spark)
    q = [(r.survey_name, r.question, r.text, r.position) for r in
         SV.survey_questions(forms).orderBy("position").collect()]
    assert q == [("TripSurvey", "comfort", "How comfortable?", 0), ("TripSurvey", "reasons", "Why this mode?", 1)]
    o = [(r.code, r.text, r.position) for r in SV.survey_options(forms).orderBy("position").collect()]
    assert o == [("cost", "Cheaper", 0), ("3", "3", 1), ("5", "Very (5)", 2), ("time", "Faster", 3),
                 ("y", "Young", 4)]


def _response(name, root):
    return json.dumps({"data": {"name": name, "jsonDocResponse": {"root": root}}})


def test_answers_are_flattened_and_translated(spark):
    forms = _forms(spark)
    trips = B.trips(spark, [
        {"trip_id": "a", "user_input": {"trip_user_input": _response(
            "TripSurvey", {"start": "2024-01-05T08:00:00", "ride": {"comfort": "5.0", "reasons": "cost time"},
                           "note": "windy", "empty": ""})}},
        # deliberately truncated survey text, made up for the test
        {"trip_id": "b", "user_input": {"trip_user_input": '{"data": {"name": "TripSurvey", "jsonDoc'}},
        {"trip_id": "c", "user_input": {"trip_user_input": _response(
            "TripSurvey", {"ride": {"comfort": "3", "reasons": "time"}, "g": {"comfort": None}})}},
    ])
    rows = P.participant_trip_rows(trips, B.participants(spark))
    got = {(r.trip_id, r.question): (r.answer, r.answer_text) for r in SV.survey_answers(rows, forms).collect()}
    assert got[("a", "comfort")] == ("5.0", "Very (5)")
    assert got[("a", "reasons")] == ("cost time", "Cheaper\nFaster")
    assert got[("a", "note")] == ("windy", "windy")
    assert ("a", "empty") not in got
    assert all(t != "b" for t, _ in got)
    assert got[("c", "comfort")] == ("3", "3")

    responses = SV.survey_responses_raw(rows)
    dist = SV.answer_distribution(SV.survey_answers(rows, forms), responses, SV.survey_questions(forms),
                                  SV.survey_options(forms))
    unfolded = {(r.question, r.label): (r.value, r.position, r.responses)
                for r in dist.filter("period = 'all' AND NOT folded").collect()}
    assert unfolded == {("comfort", "Very (5)"): (1, 2, 2), ("comfort", "3"): (1, 1, 2),
                        ("reasons", "Faster"): (1, 3, 2)}


def test_repeated_names_join_in_document_order(spark):
    leaves = spark.createDataFrame(
        [("t", "u", 2024, 1, "S", [0, 1], "q", "b"), ("t", "u", 2024, 1, "S", [0, 0], "q", "a")],
        "trip_id string, user_id string, year int, month int, survey_name string, path array<int>, "
        "name string, value string")
    assert SV.merge_answers(leaves).first().answer == "a;b"


def test_per_survey_options(spark):
    # made-up second form that reuses the code 'cost' with its own text
    other = FORM.replace("Cheaper", "Lower price").replace("/root/", "/other/")
    forms = B.table(spark, "survey_forms", [("TripSurvey", 0, FORM), ("OtherSurvey", 1, other)])
    shared = {r.code: r.text for r in SV.survey_options(forms).collect()}
    own = {(r.survey_name, r.code): r.text for r in SV.survey_options(forms, per_survey=True).collect()}
    assert shared["cost"] == "Cheaper"
    assert own[("TripSurvey", "cost")] == "Cheaper" and own[("OtherSurvey", "cost")] == "Lower price"
    trips = B.trips(spark, [{"trip_id": "a", "user_input": {"trip_user_input": _response(
        "OtherSurvey", {"ride": {"reasons": "cost"}})}}])
    rows = P.participant_trip_rows(trips, B.participants(spark))
    got = [r.answer_text for r in SV.survey_answers(rows, forms, per_survey_options=True).collect()]
    assert got == ["Lower price"]


def test_answers_keep_their_type_at_any_depth(spark):
    deep = {"depth": "found"}
    for i in range(12):
        deep = {f"g{i}": deep}
    # made-up answers that look like JSON containers or numbers
    trips = B.trips(spark, [{"trip_id": "a", "user_input": {"trip_user_input": _response("TripSurvey", {
        "x": "[none]", "y": "{x} note", "z": "[1,2]", "list": [1, 2.5], "yes": True, "no": None, **deep})}}])
    rows = P.participant_trip_rows(trips, B.participants(spark))
    leaves = SV.flatten_answers(SV.survey_responses_raw(rows))
    assert sorted((r.name, r.value) for r in leaves.collect()) == [
        ("depth", "found"), ("list", "1"), ("list", "2.5"), ("x", "[none]"), ("y", "{x} note"), ("yes", "true"),
        ("z", "[1,2]")]


def test_only_numbers_have_an_integer_form(spark):
    columns = "trip_id string, user_id string, year int, month int, survey_name string, question string, answer string"
    answers = spark.createDataFrame([("t", "u", 2024, 1, "S", a, a) for a in ("4d", "4.0", "NaN", "5e0")], columns)
    options = spark.createDataFrame([("4", "four", 0), ("5", "five", 1), ("0", "zero", 2)], "code string, text string, position int")
    got = {r.answer: r.answer_text for r in SV.translate_answers(answers, options).collect()}
    assert got == {"4d": "4d", "4.0": "four", "NaN": "NaN", "5e0": "five"}
