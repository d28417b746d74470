"""Bronze, silver and gold tables on Spark, built from config rows instead of per-table code."""

from tierworks.config.specs import BronzeSpec, GoldSpec, Join, Rule, SilverSpec
from tierworks.errors import (
    ConcurrentWrite,
    ConfigError,
    MissingTable,
    RuleViolation,
    TierworksError,
)
from tierworks.plans.batch import BatchModel
from tierworks.plans.warehouse import Update, Warehouse
from tierworks.sources.dropzone import DropZone
from tierworks.storage.catalog import Catalog
from tierworks.storage.table import Table

__all__ = [
    "BatchModel",
    "BronzeSpec",
    "Catalog",
    "ConcurrentWrite",
    "ConfigError",
    "DropZone",
    "GoldSpec",
    "Join",
    "MissingTable",
    "Rule",
    "RuleViolation",
    "SilverSpec",
    "Table",
    "TierworksError",
    "Update",
    "Warehouse",
]
