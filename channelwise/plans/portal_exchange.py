"""Load portal files and export users in the portal's file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from channelwise import labels
from channelwise.functions.columns import first_match, alias_columns
from channelwise.functions.tax_ids import mask_tax_id
from channelwise.model.opportunities import match_customers
from channelwise.rules import DEFAULT_RULES, Rules
from channelwise.sources.csv_files import read_csv, write_csv
from channelwise.sources.editions import new_edition
from channelwise.sources.portal_folder import (
    decode_files,
    get_export_rows,
    skipped_files,
)
from channelwise.sources.schemas import SCHEMAS
from channelwise.sources.scratch import checkpoint
from channelwise.sources.store import Store


def load_portal_files(
    files: DataFrame, target: str, rules: Rules = DEFAULT_RULES
) -> Store:
    """Decode each file once and write the ``portal_export`` and ``skipped_files`` tables."""
    decoded = checkpoint(decode_files(files, rules))
    store = Store(files.sparkSession, target)
    store.replace_all(
        {
            "portal_export": get_export_rows(decoded),
            "skipped_files": skipped_files(decoded),
        }
    )
    store.commit()
    return store


def export_regions(
    users: DataFrame, customers: DataFrame, target: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Overwrite the regional export with the users in each branch's state, as CSV partitioned by state.

    Each task writes its own rows for each state without a shuffle, so a large state does not cause skew.
    """
    matched = match_customers(users.where("branch_id IS NOT NULL"), customers)
    column_exprs = {
        "cnpj": mask_tax_id("tax_id"),
        "nome": "coalesce(legal_name, portal_name)",
        "municipio": "portal_city",
        "uf": "portal_state",
        "portal": lit(labels.YES),
        "integracao": first_match(
            {labels.YES: "customer_id IS NOT NULL AND is_integrated = 1"}, labels.NO
        ),
    }
    exprs_by_header = {
        rules.portal_headers[column]: expr for column, expr in column_exprs.items()
    }
    export_df = matched.select(*alias_columns(**exprs_by_header, region="portal_state"))
    with new_edition(export_df.sparkSession, target) as version_path:
        write_csv(export_df, version_path, split_by=["region"])


def read_regional_export(spark: SparkSession, target: str) -> DataFrame:
    """Read the regional export from its CSV files."""
    return read_csv(spark, target, SCHEMAS["portal_export"])
