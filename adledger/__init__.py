"""A daily data mart of advertising spend and CRM revenue, built on Apache Spark."""

from adledger.settings import Rule, Settings
from adledger.sources.folder import DataFolder
from adledger.warehouse import Warehouse

__all__ = ["DataFolder", "Rule", "Settings", "Warehouse"]
