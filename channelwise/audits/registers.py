"""Post-load checks on the raw tables: row counts, tax ids, completeness and referential integrity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from channelwise.audits.movements import (
    audit_discarded_movements,
    count_movements_by_type,
)
from channelwise.functions.columns import first_match, alias_columns
from channelwise.functions.tax_ids import (
    compute_check_digits,
    mask_tax_id,
    parse_tax_id,
)
from channelwise.model.sales import standardize_movements
from channelwise.operators.joins import union_by_name, lookup_join
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.scratch import checkpoint
from channelwise.sources.tables import Tables, create_small_table


class ForeignKey(NamedTuple):
    """A foreign key that the ERP implies but does not enforce; ``columns`` maps child to parent columns."""

    child: str
    parent: str
    columns: Mapping[str, str]


FOREIGN_KEYS = {
    "customer_city": ForeignKey(
        "cadcli", "cadcid", {"cod_cidade": "cod_cidade", "cod_estado": "cod_estado"}
    ),
    "customer_group": ForeignKey("cadcli", "cadgrp", {"cod_grpcli": "cod_grpcli"}),
    "customer_assignment": ForeignKey("cadcli", "vinest", {"cod_cli": "cod_client"}),
    "seller_supervisor": ForeignKey(
        "cadven", "cadsup", {"cod_supervisor": "cod_supervisor"}
    ),
    "invoice_customer": ForeignKey("movnfs", "cadcli", {"cod_cliente": "cod_cli"}),
    "invoice_seller": ForeignKey("movnfs", "cadven", {"cod_vendedor": "cod_vendedor"}),
}


def find_orphans(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    """Return the child rows with no matching parent. Rows with a null foreign key count as orphans."""
    parent_df = tables[foreign_key.parent].select(*alias_columns(**foreign_key.columns))
    id_col = ERP_TABLES[foreign_key.child].key[0]
    return lookup_join(
        tables[foreign_key.child],
        parent_df,
        parent_df.columns,
        "left_anti",
        spread_by=id_col,
    )


def find_all_orphans(tables: Tables) -> DataFrame:
    """Return the orphaned records for every foreign key."""
    return union_by_name(
        find_orphans(tables, foreign_key).select(
            *alias_columns(
                relation=lit(name),
                record_id=ERP_TABLES[foreign_key.child].key[0],
                missing_code=next(iter(foreign_key.columns)),
            )
        )
        for name, foreign_key in FOREIGN_KEYS.items()
    )


def count_table_rows(
    tables: Tables, table_names: Iterable[str] = ERP_TABLES
) -> DataFrame:
    """Return the ``row_count`` of each named table."""
    return union_by_name(
        tables[name].agg(*alias_columns(table_name=lit(name), row_count="count(*)"))
        for name in table_names
    )


def count_erp_rows(tables: Tables, type_counts_df: DataFrame) -> DataFrame:
    """Count the rows of each ERP table, deriving the invoice count from the counts by movement type."""
    invoice_count_df = type_counts_df.agg(
        *alias_columns(table_name=lit("movnfs"), row_count="coalesce(sum(total), 0)")
    )
    return count_table_rows(
        tables, [name for name in ERP_TABLES if name != "movnfs"]
    ).union(invoice_count_df)


def profile_key_lengths(df: DataFrame, column: str) -> DataFrame:
    """Count the values of a string key by ``length``, ignoring trailing spaces."""
    return df.groupBy(*alias_columns(length=f"length(rtrim({column}))")).count()


def audit_raw_completeness(tables: Tables) -> DataFrame:
    """Return five counts of incomplete records in the raw master data, as ``item`` and ``value``."""
    count_dfs = [
        tables["cadcli"].agg(
            *alias_columns(
                no_group="count_if(cod_grpcli IS NULL)",
                no_status="count_if(bloqueado IS NULL)",
            )
        ),
        find_orphans(tables, FOREIGN_KEYS["customer_city"]).agg(
            *alias_columns(orphan_city="count(*)")
        ),
        find_orphans(tables, FOREIGN_KEYS["customer_assignment"]).agg(
            *alias_columns(no_assignment="count(*)")
        ),
        tables["cadven"].agg(
            *alias_columns(no_supervisor="count_if(cod_supervisor IS NULL)")
        ),
    ]
    return union_by_name(df.unpivot([], None, "item", "value") for df in count_dfs)


def load_check_report(tables: Tables) -> DataFrame:
    """Build the post-load data quality report, with one row per metric."""
    type_counts_df = checkpoint(
        count_movements_by_type(standardize_movements(tables["movnfs"]))
    )
    checks = {
        "rows": count_erp_rows(tables, type_counts_df),
        "tax_id_length": profile_key_lengths(tables["cadcli"], "cgc_cpf"),
        "movements": audit_discarded_movements(type_counts_df)
        .drop("discarded_pct")
        .unpivot([], None, "item", "value"),
        "movement_type": type_counts_df.select("movement_type", "total"),
        "gaps": audit_raw_completeness(tables),
    }
    return union_by_name(
        metrics_df.toDF("item", "value").select(
            *alias_columns(check_name=lit(name), item="string(item)"), "value"
        )
        for name, metrics_df in checks.items()
    )


def profile_columns(tables: Tables, keys_checked: bool = False) -> DataFrame:
    """Profile every ERP column: row, null and exact distinct counts, plus total characters for strings.

    Empty strings count as null. Each table is scanned once per data type, and all values of a type share one
    aggregation. With a single scan for all types, a task would hold the values of every column at once.

    Args:
        keys_checked: whether primary keys are known to be unique, as they are after a reload. If so,
            single-column keys are not shuffled again to count their distinct values.
    """
    columns = [
        (name, field.name, "bigint" if field.type == "int" else field.type)
        for name, table in ERP_TABLES.items()
        for field in table.fields
    ]

    def is_unique(table: str, column: str) -> bool:
        return keys_checked and ERP_TABLES[table].key == (column,)

    def build_value_sql(table: str, column: str, data_type: str) -> str:
        value = (
            f"nullif({column}, '')"
            if data_type == "string"
            else f"CAST({column} AS {data_type})"
        )
        # For a unique column, only null versus non-null matters.
        return (
            f"if({value} IS NULL, NULL, CAST(1 AS {data_type}))"
            if is_unique(table, column)
            else value
        )

    def profile_type(data_type: str) -> DataFrame:
        stack_args_by_table = defaultdict(list)
        for column_no, (table, column, column_type) in enumerate(columns):
            if column_type == data_type:
                stack_args_by_table[table].append(
                    f"{column_no}, {build_value_sql(table, column, data_type)}"
                )
        unpivoted_df = union_by_name(
            tables[table].selectExpr(
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (column_no, value)"
            )
            for table, pairs in stack_args_by_table.items()
        )
        aggs = alias_columns(
            row_count="sum(count)",
            null_count="sum(if(value IS NULL, count, 0))",
            distinct_count="count(value)",
            text_chars="sum(count * length(value))" if data_type == "string" else "0L",
        )
        return (
            unpivoted_df.groupBy("column_no", "value")
            .count()
            .groupBy("column_no")
            .agg(*aggs)
        )

    stats_df = union_by_name(
        map(profile_type, dict.fromkeys(data_type for _, _, data_type in columns))
    )
    metadata_df = create_small_table(
        stats_df.sparkSession,
        [
            (column_no, table, column, data_type, is_unique(table, column))
            for column_no, (table, column, data_type) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, data_type string, is_unique boolean",
    )
    profile_df = metadata_df.join(stats_df, "column_no", "left").fillna(0)
    overrides = {
        "distinct_count": expr("if(is_unique, row_count - null_count, distinct_count)"),
        "text_chars": expr("if(data_type = 'string', text_chars, NULL)"),
    }
    return profile_df.withColumns(overrides).drop("column_no", "data_type", "is_unique")


def audit_tax_ids(customers_df: DataFrame) -> DataFrame:
    """Classify each customer's tax id as valid, malformed or having wrong check digits."""
    parsed_df = customers_df.withColumn("number", parse_tax_id("tax_id"))
    digits_df = parsed_df.select(
        "customer_id",
        "tax_id",
        *alias_columns(expected_digits=compute_check_digits("number")),
    )
    conditions = {
        "malformed": "expected_digits IS NULL",
        "valid": "endswith(tax_id, expected_digits)",
    }
    return digits_df.select(
        "*",
        *alias_columns(
            verdict=first_match(conditions, "wrong_digits"),
            masked_tax_id=mask_tax_id("if(expected_digits IS NULL, NULL, tax_id)"),
        ),
    )
