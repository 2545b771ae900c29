"""Count violations of the ERP's not-null, width and key constraints, which files do not enforce.

Each record is scanned once and emits one check row per violated rule and per non-null key. A
single aggregation over these rows then counts the violations for all rules and tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline

from channelwise.functions.columns import decode, alias_columns
from channelwise.functions.csv_fields import MAX_CODE
from channelwise.operators.joins import union_by_name
from channelwise.sources.erp_dump import drop_header_lines, field_of, split_lines
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.tables import Tables, create_small_table

# Values that are valid for the Spark type but out of range for the ERP type.
_OUT_OF_RANGE = {
    "int": f"{{}} NOT BETWEEN 0 AND {MAX_CODE}",
    "double": "abs({}) >= double('Infinity')",
}


class ConstraintRule(NamedTuple):
    """A table constraint. ``broken_if`` is a SQL predicate with ``{}`` for the column, or None for a unique key."""

    table: str
    name: str
    columns: tuple[str, ...]
    broken_if: str | None = None


def get_constraint_rules() -> Iterator[ConstraintRule]:
    """Yield the not-null, width and primary-key rules for all ERP tables."""
    for name, table in ERP_TABLES.items():
        yield ConstraintRule(name, "primary_key", table.key)
        for field in table.fields:
            if field.required:
                yield ConstraintRule(name, "not_null", (field.name,), "{} IS NULL")
            if field.width:
                yield ConstraintRule(
                    name, "width", (field.name,), f"length({{}}) > {field.width}"
                )


def count_table_violations(tables: Tables) -> DataFrame:
    """Count the rows that violate each rule in the seven typed ERP tables."""
    range_rules = [
        ConstraintRule(name, "range", (field.name,), _OUT_OF_RANGE[field.type])
        for name, table in ERP_TABLES.items()
        for field in table.fields
        if field.type in _OUT_OF_RANGE
    ]
    rules = [*get_constraint_rules(), *range_rules]
    check_dfs = (
        tables[name].select(inline(_build_rule_checks(rules, name, lambda c: c)))
        for name in ERP_TABLES
    )
    return _count_violations(union_by_name(check_dfs), rules)


def count_dump_violations(lines_df: DataFrame) -> DataFrame:
    """Count the dump lines that violate each rule, comparing fields as strings.

    The ERP allows duplicate tax ids, but they are also reported because they make portal matches ambiguous.
    """
    rules = [
        *get_constraint_rules(),
        ConstraintRule("cadcli", "repeated_tax_id", ("cgc_cpf",)),
    ]
    checks = {
        name: _build_rule_checks(rules, name, partial(field_of, table))
        for name, table in ERP_TABLES.items()
    }
    records_df = split_lines(drop_header_lines(lines_df)).where("fits")
    return _count_violations(
        records_df.select(inline(decode("erp_table", checks))), rules
    )


def _build_rule_checks(
    rules: Sequence[ConstraintRule], table: str, get_column_sql: Callable[[str], str]
) -> Column:
    def build_check_sql(rule_no: int, rule: ConstraintRule) -> str:
        values = [get_column_sql(column) for column in rule.columns]
        if rule.broken_if:
            condition = rule.broken_if.format(*values)
            key = "string(NULL)"
        else:
            condition = " AND ".join(f"{value} IS NOT NULL" for value in values)
            # Length-prefix all but the last key part so that ('1', '23') and ('12', '3') do not collide.
            parts = [f"length({value}), ':', {value}" for value in values[:-1]] + [
                f"string({values[-1]})"
            ]
            key = f"concat({', '.join(parts)})"
        return (
            f"if({condition}, struct({rule_no} AS rule_no, {key} AS claimed_key), NULL)"
        )

    checks = (
        build_check_sql(rule_no, rule)
        for rule_no, rule in enumerate(rules)
        if rule.table == table
    )
    return expr(f"array({', '.join(checks)})")


def _count_violations(
    checks_df: DataFrame, rules: Sequence[ConstraintRule]
) -> DataFrame:
    key_counts_df = (
        checks_df.where("rule_no IS NOT NULL").groupBy("rule_no", "claimed_key").count()
    )
    violations_by_rule = key_counts_df.where(
        "claimed_key IS NULL OR count > 1"
    ).groupBy("rule_no")
    rules_df = create_small_table(
        checks_df.sparkSession,
        [
            (rule_no, rule.table, rule.name, "+".join(rule.columns))
            for rule_no, rule in enumerate(rules)
        ],
        "rule_no int, erp_table string, rule string, column_name string",
    )
    counts_df = rules_df.join(
        violations_by_rule.agg(*alias_columns(violations="sum(count)")),
        "rule_no",
        "left",
    )
    return counts_df.drop("rule_no").fillna(0)
