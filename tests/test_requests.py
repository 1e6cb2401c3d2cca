import pytest
from pyspark.sql import functions as F

from attrition.plans import requests as job
from attrition.sources.requests import PARSED, request_reasons, with_parsed_payload
from tests.helpers import assert_same_rows, duck

CASES = [
    (job.validate_score_requests, job.VALIDATE_SCORE_REQUESTS_SQL),
    (job.first_score_requests, job.FIRST_SCORE_REQUESTS_SQL),
    (job.requests_to_customers, job.REQUESTS_TO_CUSTOMERS_SQL),
    (job.rejection_reasons_daily, job.REJECTION_REASONS_DAILY_SQL),
    (job.top_requesting_customers, job.TOP_REQUESTING_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same_rows(fn(spark, odd), duck(odd), sql)


def test_reasons_on_built_payloads(spark):
    # Made-up scoring requests, some deliberately broken, for this test.
    good = (
        '{"customer_id":1,"age":30,"gender":"Male","annual_income":10.5,"total_spend":100,'
        '"years_as_customer":2,"num_of_purchases":3,"average_transaction_amount":33.3,'
        '"num_of_returns":0,"num_of_support_contacts":1,"satisfaction_score":4,'
        '"last_purchase_days_ago":10,"email_opt_in":true,"promotion_response":"Ignored","notes":"x"}'
    )
    rows = [
        (1, good),
        (2, good.replace('"age":30', '"age":"30"')),
        (3, good.replace('"age":30', '"age":121')),
        (4, good.replace('"gender":"Male"', '"gender":" male"')),
        (5, good.replace('"satisfaction_score":4,', "")),
        (6, good.replace('"email_opt_in":true', '"email_opt_in":null')),
        (7, good[:40]),
        (8, "[1, 2]"),
        (9, good.replace('"num_of_returns":0', '"num_of_returns":1.5')),
        (10, good.replace('"total_spend":100', '"total_spend":-1').replace('"gender":"Male"', '"gender":"FEMALE"')),
    ]
    df = with_parsed_payload(spark.createDataFrame(rows, "id long, payload string")).select("id", request_reasons(PARSED).alias("r"))
    got = {r["id"]: r["r"] for r in df.collect()}
    assert got == {
        1: [],
        2: ["type:age"],
        3: ["range:age"],
        4: ["range:gender"],
        5: ["missing:satisfaction_score"],
        6: ["missing:email_opt_in"],
        7: ["malformed"],
        8: ["malformed"],
        9: ["type:num_of_returns"],
        10: ["range:total_spend"],
    }


def test_request_explanations_add_up_to_request_scores(spark, sf0001):
    import math

    from attrition.plans import request_streams

    scores = {r["request_id"]: r["display_score"] for r in request_streams.score_request_stream(spark, sf0001).collect()}
    rows = job.explain_score_requests(spark, sf0001, top_n=12).collect()
    assert {r["request_id"] for r in rows} == set(scores)
    for r in rows:
        total = r["expected_value"] + sum(t["shap_value"] for t in r["top_factors"])
        assert round(1 / (1 + math.exp(-total)), 4) == pytest.approx(scores[r["request_id"]], abs=1e-4)
        assert r["display_score"] == pytest.approx(scores[r["request_id"]], abs=1e-4)


def test_odd_payloads_by_hand(spark):
    """Payloads made up for the test: one valid request and small departures from it."""
    import json

    from attrition.operators.requests import requests_to_customers
    from attrition.schema import REQUEST_FIELDS
    from attrition.sources.requests import validate_requests

    values = {"integer": 3, "number": 2.5, "boolean": True, "text": "x"}
    good = {name: values.get(kind, "x") for name, kind in REQUEST_FIELDS} | {"gender": "Female"}
    text = json.dumps(good)

    def with_age(age: str) -> str:
        return text.replace('"age": 3', f'"age": {age}')

    cases = {
        text: [],
        f" {text}\n": [],
        f"{text} xyz": ["malformed"],
        text + text: ["malformed"],
        f"{text}, {text}": ["malformed"],
        f"{text}], [1": ["malformed"],
        f"[{text}]": ["malformed"],
        "": ["malformed"],
        "{},5]": ["malformed"],
        '{},"length":15}': ["malformed"],
        f"{text},{len(text) + 5}]": ["malformed"],
        "3": ["malformed"],
        text[:-1] + ', "age": 4}': [],
        with_age("30.0"): [],
        with_age("3e1"): [],
        with_age("30.5"): ["type:age"],
        with_age('"30"'): ["type:age"],
        with_age("121"): ["range:age"],
        text.replace('"customer_id": 3', '"customer_id": 99999999999999999999'): ["type:customer_id"],
        text.replace('"customer_id": 3', '"customer_id": 9223372036854775807'): [],
    }
    rows = [(k, payload) for k, payload in enumerate(cases)]
    requests = spark.createDataFrame(rows, "request_id long, payload string").selectExpr(
        "request_id", "TIMESTAMP'2026-01-01' AS received_at", "TIMESTAMP'2026-01-01' AS event_time", "1L AS customer_id", "'batch-api' AS channel", "payload"
    )
    got = {r["request_id"]: r["reasons"] for r in validate_requests(requests).collect()}
    assert {payload: got[k] for k, payload in rows} == cases
    customers = requests_to_customers(requests).collect()
    assert len(customers) == sum(not reasons for reasons in cases.values())
    assert all(value is not None for row in customers for value in row)


def test_a_filter_on_the_checks_parses_each_payload_once(spark):
    df = with_parsed_payload(spark.createDataFrame([(1, "{}")], "id long, payload string"))
    plan = df.where(F.size(request_reasons(PARSED)) == 0).select("id", PARSED)._jdf.queryExecution().optimizedPlan().toString()
    parsing = [line for line in plan.splitlines() if '{"payload":' in line]
    assert len(parsing) == 1, plan


def test_valid_payloads_are_read_without_judging_field_by_field(spark):
    """Payloads made up for the test; each departure must be judged with care, whatever it turns out to be."""
    import json

    from attrition.schema import REQUEST_FIELDS

    values = {"integer": 3, "number": 2.5, "boolean": True, "text": "Ignored"}
    text = json.dumps({name: values[kind] for name, kind in REQUEST_FIELDS} | {"gender": "Female"})
    careful = {
        text[:-1] + ', "age": "x"}': ["type:age"],
        text[:-1] + ', "age": null}': ["missing:age"],
        text.replace('"Ignored"', "true"): ["type:promotion_response"],
        text.replace('"Ignored"', "5"): ["type:promotion_response"],
        text.replace('"Ignored"', '"5"'): [],
        text.replace('"age": 3', '"age": 3.0'): [],
        text.replace('"total_spend": 2.5', '"total_spend": -0.0'): [],
        text.replace('"total_spend": 2.5', '"total_spend": "NaN"'): ["type:total_spend"],
        text.replace('"total_spend": 2.5', '"total_spend": NaN'): ["malformed"],
        text.replace('"', "'"): ["malformed"],
        f"{text}]}} x": ["malformed"],
        f"{text},{text}": ["malformed"],
        f"{text} {text}": ["malformed"],
        text[:-1]: ["malformed"],
    }
    cases = {text: [], text[:-1] + ', "age": 4}': []} | careful
    df = with_parsed_payload(spark.createDataFrame([(x,) for x in cases], "payload string"))
    rows = df.select("payload", F.col(f"{PARSED}.plain").isNotNull().alias("plain"), F.col(f"{PARSED}.other").isNotNull().alias("other"), request_reasons(PARSED).alias("reasons")).collect()
    assert {r["payload"]: r["reasons"] for r in rows} == cases
    assert {r["payload"] for r in rows if not r["plain"]} == set(careful)
    assert not any(r["plain"] and r["other"] for r in rows)
