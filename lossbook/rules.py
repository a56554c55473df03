"""Business rules: portfolio product mappings, valid claim statuses and customer tiers."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from types import MappingProxyType
from typing import Any, Self

HEALTH_LIFE = "health_life"
PROPERTY_CASUALTY = "property_casualty"


class RulesError(ValueError):
    """Raised when the rules config is malformed, or a setting is missing or has the wrong type."""


@dataclass(frozen=True)
class BusinessRules:
    """Immutable business rules shared by a run's data quality checks and marts."""

    portfolios: Mapping[str, tuple[str, ...]]
    claim_status: Mapping[str, str]
    customer_tiers: tuple[str, ...]
    unknown_customer_tier: str

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse and validate a JSON rules config. Only ``customer_tiers`` is optional."""
        try:
            config = json.loads(text)
        except json.JSONDecodeError as error:
            raise RulesError(f"the rules are not valid JSON: {error}") from error
        _require_keys(
            config, "the rules", "portfolios", "claim_status", "unknown_customer_tier"
        )
        portfolios = config["portfolios"]
        statuses = config["claim_status"]
        _require_keys(portfolios, "portfolios", HEALTH_LIFE, PROPERTY_CASUALTY)
        _require_keys(statuses, "claim_status", "approved", "rejected", "pending")
        return cls(
            portfolios=MappingProxyType(
                {name: _get_strings(portfolios, name) for name in portfolios}
            ),
            claim_status=MappingProxyType(
                {name: _get_string(statuses, name) for name in statuses}
            ),
            customer_tiers=_get_strings(config, "customer_tiers"),
            unknown_customer_tier=_get_string(config, "unknown_customer_tier"),
        )

    @property
    def approved(self) -> str:
        return self.claim_status["approved"]

    @property
    def rejected(self) -> str:
        return self.claim_status["rejected"]

    @property
    def pending(self) -> str:
        return self.claim_status["pending"]

    @property
    def statuses(self) -> tuple[str, ...]:
        """All valid claim statuses."""
        return tuple(self.claim_status.values())

    @property
    def claim_types(self) -> tuple[str, ...]:
        """All valid claim types: the distinct product codes across all portfolios."""
        return tuple(sorted(set().union(*self.portfolios.values())))


def load_rules(path: str | Path | None) -> BusinessRules:
    """Load rules from a UTF-8 JSON file, or return the defaults if ``path`` is None."""
    if path is None:
        return DEFAULT_RULES
    return BusinessRules.from_json(Path(path).read_text(encoding="utf-8-sig"))


def _require_keys(section: Any, section_name: str, *keys: str) -> None:
    if not isinstance(section, dict):
        raise RulesError(f"{section_name} must be a JSON object")
    if missing := [key for key in keys if key not in section]:
        raise RulesError(f"missing from {section_name}: {', '.join(missing)}")


def _get_string(section: dict[str, Any], key: str) -> str:
    if not isinstance(section[key], str):
        raise RulesError(f"{key} must be a text")
    return section[key]


def _get_strings(section: dict[str, Any], key: str) -> tuple[str, ...]:
    values = section.get(key, [])
    if not isinstance(values, list) or not all(
        isinstance(value, str) for value in values
    ):
        raise RulesError(f"{key} must be a list of texts")
    return tuple(values)


# Default portfolios, claim statuses and customer tiers, used when no rules file is provided.
DEFAULT_RULES = BusinessRules.from_json(
    resources.files(__package__)
    .joinpath("default_rules.json")
    .read_text(encoding="utf-8")
)
