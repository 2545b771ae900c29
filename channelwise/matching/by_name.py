"""Fuzzy name matching for portal users that have no customer match by tax id."""

from pyspark.sql import DataFrame

from channelwise.functions.columns import alias_columns
from channelwise.functions.names import normalize_name
from channelwise.matching.by_tax_id import find_unmatched_users
from channelwise.operators.joins import lookup_join, skew_join
from channelwise.operators.near_match import find_fuzzy_matches
from channelwise.sources.scratch import checkpoint_all


def find_name_match_candidates(users: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair unmatched users with customers in the same state whose normalized name is within edit distance 2.

    Only distinct names are compared; the full records are joined back afterwards.
    """
    unmatched_users, customer_names = checkpoint_all(
        find_unmatched_users(users, customers)
        .select("cnpj", "nome", "uf")
        .distinct()
        .withColumn("text", normalize_name("nome")),
        customers.select(
            "customer_id",
            "legal_name",
            *alias_columns(uf="state", text=normalize_name("legal_name"))
        ),
    )
    matches = lookup_join(
        unmatched_users,
        find_fuzzy_matches(unmatched_users, customer_names, within=["uf"]),
        ["uf", "text"],
        "inner",
    )
    candidates = customer_names.withColumnRenamed("text", "known_text")
    pairs = skew_join(candidates, matches, ["uf", "known_text"])
    return pairs.select("cnpj", "nome", "uf", "customer_id", "legal_name", "distance")
