"""Explicit schemas for all inputs. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """An ERP column definition. ``width`` is the maximum length of a string column, in characters."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class ErpTable:
    """An ERP table definition: its primary key and its columns in file order. The ERP has no foreign keys."""

    key: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


# The ERP's cities, customer groups, supervisors, sellers, customers, seller assignments and invoices.
ERP_TABLES = {
    "cadcid": ErpTable(
        key=("cod_cidade", "cod_estado"),
        fields=(
            Field("cod_cidade", "bigint", required=True),
            Field("cod_estado", "string", required=True, width=2),
            Field("des_cidade", "string", required=True, width=100),
        ),
    ),
    "cadgrp": ErpTable(
        key=("cod_grpcli",),
        fields=(
            Field("cod_grpcli", "bigint", required=True),
            Field("des_grpcli", "string", required=True, width=100),
        ),
    ),
    "cadsup": ErpTable(
        key=("cod_supervisor",),
        fields=(
            Field("cod_supervisor", "bigint", required=True),
            Field("nom_completo", "string", required=True, width=100),
        ),
    ),
    "cadven": ErpTable(
        key=("cod_vendedor",),
        fields=(
            Field("cod_vendedor", "bigint", required=True),
            Field("nom_guerra", "string", required=True, width=60),
            Field("bloqueado", "int"),
            Field("cod_supervisor", "bigint"),
        ),
    ),
    "cadcli": ErpTable(
        key=("cod_cli",),
        fields=(
            Field("cod_cli", "bigint", required=True),
            Field("cgc_cpf", "string", required=True, width=14),
            Field("raz_social", "string", required=True, width=120),
            Field("nom_fantasia", "string", width=100),
            Field("cod_cidade", "bigint"),
            Field("cod_estado", "string", width=2),
            Field("bloqueado", "int"),
            Field("dat_cadastro", "timestamp_ntz", required=True),
            Field("cod_grpcli", "bigint"),
        ),
    ),
    "vinest": ErpTable(
        key=("cod_client", "cod_estabe"),
        fields=(
            Field("cod_client", "bigint", required=True),
            Field("cod_estabe", "int", required=True),
            Field("cod_vendedor", "bigint", required=True),
        ),
    ),
    "movnfs": ErpTable(
        key=("num_nota",),
        fields=(
            Field("num_nota", "bigint", required=True),
            Field("dat_emissao", "timestamp_ntz"),
            Field("cod_cliente", "bigint", required=True),
            Field("cod_estabe", "int", required=True),
            Field("des_layoutpde", "string", width=100),
            Field("vlr_totalnota", "double", required=True),
            Field("cod_vendedor", "bigint", required=True),
            Field("tip_saida", "string", required=True, width=1),
            Field("dat_cancelamento", "timestamp_ntz"),
        ),
    ),
}

# Maps each portal export column to its header in the source files.
PORTAL_HEADERS = {
    "cnpj": "CNPJ",
    "nome": "Nome",
    "municipio": "Município",
    "uf": "UF",
    "portal": "Portal",
    "integracao": "Integração",
}

_PORTAL_SCHEMA = ", ".join(f"{column} string" for column in PORTAL_HEADERS)
_CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, delivered_at timestamp_ntz"
)

SCHEMAS = {
    **{name: table.schema for name, table in ERP_TABLES.items()},
    "movnfs_feed": f"{_CHANGE_SCHEMA}, {ERP_TABLES['movnfs'].schema}",
    "erp_csv": "line_id bigint, erp_table string, file_name string, line_no int, line_text string",
    "portal_export": _PORTAL_SCHEMA,
    "portal_history": f"exported_on date, {_PORTAL_SCHEMA}",
    "portal_files": "file_name string, modified_at timestamp_ntz, file_bytes binary",
}
