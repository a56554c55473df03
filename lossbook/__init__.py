"""Insurance claims reporting, quality checks and analytics on Apache Spark."""

from lossbook.rules import DEFAULT_RULES, BusinessRules
from lossbook.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "BusinessRules", "Tables"]
