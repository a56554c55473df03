"""Tests for loading and validating business rules."""

import json

import pytest

from lossbook.rules import DEFAULT_RULES, BusinessRules, RulesError, load_rules

RULES_CONFIG = {
    "portfolios": {
        "health_life": ["VIE"],
        "property_casualty": [],
        "marine": ["BÅT", "VIE"],
    },
    "claim_status": {
        "approved": "A",
        "rejected": "R",
        "pending": "P",
        "withdrawn": "W",
    },
    "unknown_customer_tier": "?",
}


def test_loads_default_rules_when_no_path_is_given():
    assert load_rules(None) is DEFAULT_RULES
    assert DEFAULT_RULES.claim_types == ("AUTO", "HEALTH", "HOME", "LIFE")


def test_custom_portfolios_and_statuses_extend_valid_values(tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(json.dumps(RULES_CONFIG, ensure_ascii=False), encoding="utf-8")
    rules = load_rules(path)
    assert rules.claim_types == ("BÅT", "VIE")
    assert rules.statuses == ("A", "R", "P", "W")
    assert rules.customer_tiers == ()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("{", "not valid JSON"),
        ("[]", "JSON object"),
        ("{}", "portfolios, claim_status, unknown_customer_tier"),
        (
            json.dumps(RULES_CONFIG | {"portfolios": {"health_life": []}}),
            "property_casualty",
        ),
        (
            json.dumps(RULES_CONFIG | {"claim_status": {"approved": "A"}}),
            "rejected, pending",
        ),
        (
            json.dumps(RULES_CONFIG | {"customer_tiers": "GOLD"}),
            "customer_tiers must be a list",
        ),
        (json.dumps(RULES_CONFIG | {"unknown_customer_tier": None}), "must be a text"),
    ],
)
def test_invalid_rules_raise_descriptive_error(text, complaint):
    with pytest.raises(RulesError, match=complaint):
        BusinessRules.from_json(text)
