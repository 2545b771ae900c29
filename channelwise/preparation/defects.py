"""Inject data quality defects into copies of full-size tables to verify the model's safeguards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from channelwise.functions.columns import alias_columns
from channelwise.functions.draws import random_uniform
from channelwise.operators.joins import union_by_name
from channelwise.sources.schemas import ERP_TABLES
from channelwise.sources.tables import Tables


@dataclass(frozen=True)
class Defect:
    """A defect that affects each record of a table independently, with probability ``rate``."""

    name: str
    table: str
    rate: float

    @property
    def key(self) -> str:
        """The table's key column."""
        return ERP_TABLES[self.table].key[0]

    def hits(self, seed: int) -> Column:
        """Return whether a record is affected. Sampling is salted with the name, so defects are independent."""
        return random_uniform(self.key, seed, self.name) < self.rate


@dataclass(frozen=True)
class WrongValueDefect(Defect):
    """Overwrites a column of the affected records with ``value``, which defaults to null."""

    column: str
    value: object = None

    def apply(self, tables: Tables, seed: int) -> Tables:
        """Return the tables with this defect applied."""
        df = tables[self.table]
        wrong_value = lit(self.value).cast(df.schema[self.column].dataType)
        corrupted_col = when(self.hits(seed), wrong_value).otherwise(col(self.column))
        return {**tables, self.table: df.withColumn(self.column, corrupted_col)}


@dataclass(frozen=True)
class MissingRowsDefect(Defect):
    """Drops the rows of a dependent table that reference the affected records."""

    dependent_table: str
    dependent_column: str

    def apply(self, tables: Tables, seed: int) -> Tables:
        """Return the tables with this defect applied."""
        affected_keys = (
            tables[self.table]
            .where(self.hits(seed))
            .select(*alias_columns(**{self.dependent_column: self.key}))
        )
        dependent_df = tables[self.dependent_table]
        remaining_df = dependent_df.join(
            affected_keys, self.dependent_column, "left_anti"
        ).select(dependent_df.columns)
        return {**tables, self.dependent_table: remaining_df}


# Common data quality issues in a legacy ERP, at typical rates.
STANDARD_DEFECTS = (
    WrongValueDefect("null_status", "cadcli", 0.02, "bloqueado"),
    WrongValueDefect("null_group", "cadcli", 0.05, "cod_grpcli"),
    WrongValueDefect("orphan_city", "cadcli", 0.01, "cod_cidade", 999),
    MissingRowsDefect("no_assignment", "cadcli", 0.04, "vinest", "cod_client"),
    WrongValueDefect("undated", "movnfs", 0.03, "dat_emissao"),
)


def inject_defects(
    tables: Tables, defects: Sequence[WrongValueDefect | MissingRowsDefect], seed: int
) -> Tables:
    """Return the tables with all defects applied."""
    for defect in defects:
        tables = defect.apply(tables, seed)
    return tables


def list_injected_defects(
    tables: Tables, defects: Sequence[Defect], seed: int
) -> DataFrame:
    """Return one row per defect and affected record, scanning each table's key column once."""

    def list_table_defects(table: str) -> DataFrame:
        table_defects = [defect for defect in defects if defect.table == table]
        defect_names = array(
            *(when(defect.hits(seed), defect.name) for defect in table_defects)
        )
        return tables[table].select(
            *alias_columns(defect=explode(defect_names), record_id=table_defects[0].key)
        )

    return union_by_name(
        map(list_table_defects, dict.fromkeys(d.table for d in defects))
    ).where("defect IS NOT NULL")
