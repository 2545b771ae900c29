"""Cluster customer records into companies, across stores and duplicate registrations."""

from pyspark.sql import DataFrame

from channelwise.functions.columns import alias_columns
from channelwise.functions.tax_ids import company_root
from channelwise.operators.components import (
    connected_components,
    build_edges_by_shared_keys,
)
from channelwise.operators.joins import lookup_join
from channelwise.sources.scratch import checkpoint


def cluster_customers_by_company(
    customers: DataFrame, adoption: DataFrame
) -> DataFrame:
    """Return each customer's company id, the company's size and how many of its stores use the channel.

    Records are linked if they share a tax id company root, or a legal name within the same city.
    Links are transitive: each connected component is one company.
    """
    name_key_expr = "struct(city_id, state, upper(trim(legal_name)) AS name)"
    match_keys = customers.select(
        "customer_id",
        *alias_columns(
            tax_root=company_root("tax_id"),
            located_name=f"if(city_id IS NULL OR state IS NULL, NULL, {name_key_expr})",
        ),
    )
    components = connected_components(
        build_edges_by_shared_keys(
            match_keys, "customer_id", ["tax_root", "located_name"]
        )
    )
    members = checkpoint(
        customers.join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(adoption, "customer_id", "left")
        .select(
            "customer_id",
            "adopted_on",
            *alias_columns(company_id="coalesce(component, customer_id)"),
        )
    )
    company_counts = members.groupBy("company_id").agg(
        *alias_columns(company_size="count(*)", channel_members="count(adopted_on)")
    )
    members_with_counts = lookup_join(
        members, company_counts, ["company_id"], spread_by="customer_id"
    )
    return members_with_counts.select(
        "customer_id", "company_id", "company_size", "channel_members"
    )
