"""A Spark finance lakehouse that builds validated tables, marts and reports from CDC streams."""

from tallylake.lakehouse import Lakehouse
from tallylake.rule_set import RuleSet
from tallylake.session import build_session
from tallylake.settings import Settings, set_default_settings

__all__ = ["Lakehouse", "RuleSet", "Settings", "build_session", "set_default_settings"]
