"""Keyword rules: priority, substrings, literal '%', emoji and the post type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from brandpulse.functions import rules

CASES = [
    (rules.CAMPAIGN, "Eid sale now on", "Promotional Sale"),
    (rules.CAMPAIGN, "Flat 30% off", "Promotional Sale"),
    (rules.CAMPAIGN, "30 percent off", "Core Brand Campaign"),
    (rules.CAMPAIGN, "so pretty", "Ready to Wear"),
    (rules.CAMPAIGN, "unstitched lawn", "Summer Lawn"),
    (rules.CAMPAIGN, "spring edit", "Core Brand Campaign"),
    (rules.CAMPAIGN, None, "Core Brand Campaign"),
    (rules.CAMPAIGN_FB_EXT, "spring edit", "Spring Collection"),
    (rules.CAMPAIGN_IG_EXT, "spring edit", "Spring/Summer Collection"),
    (rules.CAMPAIGN_IG_EXT, "ss’26 chiffon", "Spring/Summer Collection"),
    (rules.CAMPAIGN_IG_EXT, "KHAAS chiffon", "Formals / Luxury"),
    (rules.INTENT, "Inbox us about the refund", "Brand Reply"),
    (rules.INTENT, "love the latest", "Customer Complaint"),
    (rules.INTENT, "I admire this", "Sales Inquiry"),
    (rules.INTENT, "refund please", "Customer Complaint"),
    (rules.INTENT_EXT, "refund please", "General Comment"),
    (rules.INTENT_EXT, "so happy", "Sales Lead / Inquiry"),
    (rules.INTENT_EXT, "nice, follow my page", "Spam / Bot"),
    (rules.INTENT_EXT, "❤️", "Positive Engagement"),
    (rules.INTENT_EXT, "❤", "General Comment"),
    (rules.INTENT_EXT, "🔥🔥", "Positive Engagement"),
    (rules.POST_TYPE, "https://example.com/reel/1?from=post", "post"),
    (rules.POST_TYPE, "https://example.com/REEL/1", "reel"),
    (rules.POST_TYPE, "https://example.com/videos/1", None),
    (rules.POST_TYPE, "", None),
    (rules.POST_TYPE, None, None),
]


@pytest.mark.parametrize("ruleset,text,expected", CASES)
def test_rule_cases(spark, ruleset, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(rules.classify(F.col("t"), ruleset).alias("x")).first().x
    assert got == expected


def test_every_label_reachable(spark):
    for ruleset in (rules.CAMPAIGN, rules.CAMPAIGN_FB_EXT, rules.CAMPAIGN_IG_EXT, rules.INTENT, rules.INTENT_EXT):
        rows = [(kws[0].lower(),) for _label, kws in ruleset.rules] + [("zzz",)]
        df = spark.createDataFrame(rows, "t string")
        got = {r.x for r in df.select(rules.classify(F.col("t"), ruleset).alias("x")).collect()}
        assert got == set(ruleset.labels())


def test_classifier_is_one_projection(spark):
    df = spark.createDataFrame([("a",)], "t string").select(rules.classify_intent_ext("t").alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
