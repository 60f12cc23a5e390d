"""Funnel and cohort analytics for product launches, built on PySpark."""

from funnelworks.launch import Launch
from funnelworks.sources.tables import Sources

__all__ = ["Launch", "Sources"]
