"""rowcheck: data-quality checks expressed as Spark DataFrame plans.

Rules are named boolean column expressions. The package scores them over a
DataFrame in one aggregate, flags every row rule by rule, splits valid rows
from quarantined ones, publishes checked tables, keeps a run log of pass and
fail counts, and generates seeded defects for testing the checks themselves.
"""

from rowcheck.rules import Rule, RuleSet

__all__ = ["Rule", "RuleSet"]
