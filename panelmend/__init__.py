"""Impute missing values in yearly panel data and publish the result with Apache Spark."""

from panelmend.operators.panel import Panel
from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.session import build_session
from panelmend.sinks.publisher import Target
from panelmend.sources.tables import Inputs

__all__ = ["DEFAULT_POLICY", "Inputs", "Panel", "Policy", "Target", "build_session"]
