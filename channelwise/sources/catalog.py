"""Resolve a job's inputs: the tables in a folder and the session's business rules."""

from pyspark.sql import SparkSession

from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources import files
from channelwise.sources.store import Store
from channelwise.sources.tables import ParquetTables, Tables

RULES_CONF_KEY = "spark.channelwise.rules"


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the folder as a ``Store`` if it has a committed version, otherwise as ``<name>.parquet`` tables."""
    store = Store(spark, folder)
    return store if store.version else ParquetTables(spark, folder)


def load_session_rules(spark: SparkSession) -> Rules:
    """Load rules from the JSON file set in ``spark.channelwise.rules``, or return the defaults if it is unset."""
    path = spark.conf.get(RULES_CONF_KEY, None)
    return Rules.from_dict(files.read_json(spark, path)) if path else DEFAULT_RULES
