"""Record linkage of portal users with unmatched tax ids to ERP customers, by name, location and partial tax id.

There are no labelled links. However, users whose tax id does match are known links with realistic portal
spelling, so the model trains on those, with their tax ids removed, mistyped or truncated to simulate portal
errors. Every other candidate for such a user is a known non-match. Because most unmatched users are not
customers at all, the model also trains on synthetic negatives (*decoys*): known users' names combined with a
generated valid tax id and a different city.

Candidates are customers whose name or tax id is within two edits of the user's, and those whose tax id
contains the user's digits or is a substring of them. Customers who match a user on the same attributes are
scored once, represented by the lowest customer id, with the group size as a feature. A chain with thousands of
shops therefore adds only a few candidates. If such a group scores highest, the user is reported as ambiguous
and is not linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc, expr, pmod, struct, when

from channelwise import labels
from channelwise.functions.columns import flag, alias_columns, coalesce_label
from channelwise.functions.draws import random_int64, random_uniform
from channelwise.functions.names import normalize_name
from channelwise.functions.tax_ids import (
    COMPANY_DIGITS,
    TAX_ID_LENGTH,
    compute_check_digits,
    normalize_tax_id,
    parse_tax_id,
)
from channelwise.learning.scorecard import cross_fit
from channelwise.operators.joins import lookup_join, semi_join
from channelwise.operators.near_match import MAX_EDITS, find_fuzzy_matches
from channelwise.operators.ranking import first_per_key
from channelwise.operators.sampling import weighted_choice
from channelwise.operators.subtotals import cube_levels
from channelwise.sources.scratch import checkpoint, checkpoint_all
from channelwise.sources.store import Store

SCORECARD = "scorecard"
HOLDOUT_METRICS = "held_out_quality"

_IS_LINKED = "score > 0.5 AND tied_customers = 1"

# Tax id fragments shorter than this cannot identify a customer.
_MIN_FRAGMENT_LENGTH = 4

# Brazilian legal entity suffixes, which are often omitted or abbreviated.
_LEGAL_SUFFIX_PATTERN = r"(?i)(\s+(LTDA|ME|EPP|EIRELI|SLU|S[/.]?A|CIA|&)\.?){1,3}\s*$"

# Probability of each type of corruption applied to the tax ids of known links for training.
_CORRUPTION_RATES = {"none": 0.4, "hidden": 0.25, "mistyped": 0.25, "cut": 0.1}

# Fraction of known links whose name is also used to generate a negative sample.
_NEGATIVE_SAMPLE_RATE = 0.2

# Features of a candidate pair, where ``u`` holds the user's attributes and ``c`` the customer's.
_MATCH_FEATURES = {
    "name_likeness": "1 - try_divide(levenshtein(u.name, c.name), greatest(length(u.name), length(c.name)))",
    "same_name": "int(u.name = c.name)",
    "name_missing": "int(u.name IS NULL OR c.name IS NULL)",
    "same_state": "int(u.state = c.state)",
    "same_city": "int(u.city = c.city)",
    "id_missing": "int(u.id IS NULL OR c.id IS NULL)",
    "same_id": "int(u.id = c.id)",
    "near_id": f"int(levenshtein(u.id, c.id, {MAX_EDITS}) >= 0)",
    "part_of_id": "int(contains(c.id, ltrim('0', u.id)) OR contains(u.id, ltrim('0', c.id)))",
    "same_company": "int(u.company = c.company)",
    "two_valid_ids": "int(u.id <> c.id AND u.id_is_valid AND c.id_is_valid)",
    "crowd_size": "ln(lookalikes)",
}


def link_customers(
    users: DataFrame, customers: DataFrame, output_path: str, seed: int = 42
) -> DataFrame:
    """Return one row per distinct unmatched user with its best candidate, ``score`` and ``is_linked``.

    ``tied_customers`` counts the customers with the top score; ``is_ambiguous`` is set if there are several.
    The scorecard is saved along with its precision and recall on held-out corrupted ids and negative samples.
    ``customers`` must have a ``city`` column containing the city name.
    """
    customer_attributes = _add_match_attributes(
        customers, "c", "tax_id", "legal_name", "state", "city"
    )
    queries, reference = checkpoint_all(
        _build_query_records(users, customers, seed),
        customer_attributes.select("customer_id", "legal_name", "c"),
    )
    pairs = checkpoint(_build_candidate_pairs(queries, reference))

    labelled_pairs = pairs.where("true_customer IS NOT NULL")
    labelled_pairs = labelled_pairs.withColumn(
        "is_true", flag("customer_id = true_customer AND NOT is_decoy")
    )
    scorecard, held_out = cross_fit(
        labelled_pairs, "true_customer", "is_true", list(_MATCH_FEATURES)
    )
    store = Store(users.sparkSession, output_path)
    store.replace_all(
        {
            SCORECARD: scorecard.to_table(store.spark),
            HOLDOUT_METRICS: _evaluate_linkage(queries, held_out),
        }
    )
    store.commit()

    unmatched = queries.where("true_customer IS NULL").select("subject")
    scored = scorecard.score(pairs.where("true_customer IS NULL"))
    return unmatched.join(_select_best_candidates(scored), "subject", "left").select(
        "subject.*",
        "customer_id",
        "legal_name",
        *alias_columns(
            score="coalesce(score, 0)",
            is_linked=flag(_IS_LINKED),
            is_ambiguous=flag("tied_customers > 1"),
            tied_customers="coalesce(tied_customers, 0)",
        ),
    )


def _select_best_candidates(scored: DataFrame) -> DataFrame:
    """Return the top candidate for each query record, with the number of customers tied at that score."""
    with_tie_counts = scored.withColumn(
        "tied_customers", expr("sum(lookalikes) OVER (PARTITION BY subject, score)")
    )
    return first_per_key(with_tie_counts, ["subject"], [desc("score"), "customer_id"])


def _build_query_records(
    users: DataFrame, customers: DataFrame, seed: int
) -> DataFrame:
    """Return the distinct users with no match or exactly one ``true_customer``, plus the negative samples."""
    tax_id_lookup = customers.groupBy("tax_id").agg(
        *alias_columns(holders="count(*)", true_customer="min(customer_id)")
    )
    unambiguous = lookup_join(users, tax_id_lookup, ["tax_id"]).where(
        "(holders > 1) IS NOT TRUE"
    )
    records = unambiguous.selectExpr(
        "struct(cnpj, nome, municipio, uf) AS subject", "tax_id", "true_customer"
    )
    with_corruption_type = checkpoint(records.distinct()).withColumns(
        {
            "damage": when(
                col("true_customer").isNotNull(),
                weighted_choice("subject", _CORRUPTION_RATES, seed),
            ),
            "place": (
                pmod(random_int64("subject", seed, "mistyped digit"), TAX_ID_LENGTH) + 1
            ).cast("int"),
        }
    )
    corrupted_tax_id = """CASE damage
        WHEN 'hidden' THEN NULL
        WHEN 'mistyped' THEN overlay(tax_id, string((int(substr(tax_id, place, 1)) + 3) % 10), place)
        WHEN 'cut' THEN substr(tax_id, 4)
        ELSE tax_id END"""
    real_users = with_corruption_type.selectExpr(
        "subject", f"{corrupted_tax_id} AS tax_id", "true_customer", "damage"
    )
    combined = real_users.union(
        _generate_negative_samples(
            with_corruption_type.where("true_customer IS NOT NULL"), seed
        )
    )
    with_attributes = _add_match_attributes(
        combined, "u", "tax_id", "subject.nome", "subject.uf", "subject.municipio"
    )
    return with_attributes.selectExpr(
        "subject", "true_customer", "damage", "damage <=> 'decoy' AS is_decoy", "u"
    )


def _generate_negative_samples(known_links: DataFrame, seed: int) -> DataFrame:
    sampled = known_links.where(
        random_uniform("subject", seed, "decoy") < _NEGATIVE_SAMPLE_RATE
    )
    with_random_id = sampled.withColumn(
        "number", pmod(random_int64("subject", seed, "decoy tax id"), 10**TAX_ID_LENGTH)
    )
    valid_tax_id = concat(
        expr("format_string('%012d', number div 100)"), compute_check_digits("number")
    )
    subject = "struct(tax_id AS cnpj, subject.nome, reverse(subject.municipio) AS municipio, subject.uf)"
    return with_random_id.withColumn("tax_id", valid_tax_id).selectExpr(
        f"{subject} AS subject", "tax_id", "true_customer", "'decoy' AS damage"
    )


def _add_match_attributes(
    df: DataFrame, alias: str, tax_id: str, name: str, state: str, city: str
) -> DataFrame:
    """Add a struct of normalized match attributes. All-zero and non-numeric tax ids are treated as missing."""
    normalized = df.withColumn("_id", normalize_tax_id(tax_id)).withColumns(
        {
            "_id": expr("if(ltrim('0', _id) = '', NULL, _id)"),
            "_number": parse_tax_id("_id"),
            "_name": normalize_name(
                f"regexp_replace({name}, r'{_LEGAL_SUFFIX_PATTERN}', '')"
            ),
        }
    )
    attributes = alias_columns(
        id="_id",
        id_is_valid=col("_id").endswith(compute_check_digits("_number")),
        company=f"left(_id, {COMPANY_DIGITS})",
        name="nullif(_name, '')",
        state=f"upper(trim({state}))",
        city=normalize_name(city),
    )
    return normalized.withColumn(alias, struct(*attributes))


def _build_candidate_pairs(queries: DataFrame, reference: DataFrame) -> DataFrame:
    """Pair each query record with its candidate customers and compute the match features."""

    def unpivot_match_fields(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "*", f"stack(2, 'name', {alias}.name, 'id', {alias}.id) AS (field, text)"
        )

    query_texts = unpivot_match_fields(queries, "u")
    reference_texts = unpivot_match_fields(reference, "c")
    fuzzy_matches = lookup_join(
        query_texts,
        find_fuzzy_matches(query_texts, reference_texts, within=["field"]),
        ["field", "text"],
        "inner",
    )
    query_fragments, reference_fragments = _build_tax_id_blocking_keys(
        queries, reference
    )

    def explode_blocking_keys(alias: str) -> Column:
        # Distinguish customers matched on name by their company, and all others by their name.
        discriminator = f"if(field = 'name', {alias}.company, {alias}.name)"
        grouping_sets = cube_levels(
            f"{alias}.state", f"{alias}.city", discriminator
        ).values()
        hashes = (
            f"xxhash64({', '.join([str(index), *attributes])})"
            for index, attributes in enumerate(grouping_sets)
        )
        return expr(f"explode(array({', '.join(hashes)})) AS agreement")

    join_keys = ["field", "known_text", "agreement"]
    # The merge hint prevents a broadcast join: Spark's size estimate ignores the rows added by exploding.
    representatives = (
        reference_texts.withColumnRenamed("text", "known_text")
        .unionByName(reference_fragments)
        .select("customer_id", "field", "known_text", explode_blocking_keys("c"))
        .groupBy(join_keys)
        .agg(*alias_columns(customer_id="min(customer_id)", lookalikes="count(*)"))
        .hint("merge")
    )
    probes = (
        fuzzy_matches.select(query_fragments.columns)
        .union(query_fragments)
        .select("*", explode_blocking_keys("u"))
    )
    matches = lookup_join(probes, representatives, join_keys, "inner", costly=True)
    candidates = matches.groupBy(
        "subject", "true_customer", "is_decoy", "u", "customer_id"
    ).agg(*alias_columns(lookalikes="min(lookalikes)"))
    return lookup_join(
        candidates, reference, ["customer_id"], "inner", costly=True
    ).select(
        "subject",
        "true_customer",
        "is_decoy",
        "customer_id",
        "legal_name",
        "lookalikes",
        *alias_columns(**_MATCH_FEATURES),
    )


def _build_tax_id_blocking_keys(
    queries: DataFrame, reference: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return query records keyed by their digits (``known_text``), and customers by each such key in their id.

    A query record with too many digits gets one key for every substring that is as long as a tax id.
    """

    def explode_substrings(df: DataFrame, digits: str, lengths: str) -> DataFrame:
        starts = f"sequence(1, length({digits}) - size + 1)"
        substrings = f"flatten(transform({lengths}, size -> transform({starts}, at -> substr({digits}, at, size))))"
        eligible = df.where(f"length({digits}) >= {_MIN_FRAGMENT_LENGTH}")
        columns = alias_columns(
            field="'digits'", known_text=f"explode(array_distinct({substrings}))"
        )
        return eligible.select("*", *columns)

    digits = "ltrim('0', u.id)"
    query_fragments = explode_substrings(
        queries, digits, f"array(least(length({digits}), {TAX_ID_LENGTH}))"
    )
    reference_fragments = explode_substrings(
        reference, "c.id", f"sequence({_MIN_FRAGMENT_LENGTH}, {TAX_ID_LENGTH})"
    )
    return query_fragments, semi_join(
        reference_fragments, query_fragments.select("known_text")
    )


def _evaluate_linkage(queries: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute precision and recall per corruption type, for the negative samples, and overall.

    Uncorrupted ids are excluded because they need no model. Any link for a negative sample is a false positive.
    """
    links = (
        _select_best_candidates(held_out).where(_IS_LINKED).select("subject", "is_true")
    )
    outcomes = queries.where("damage <> 'none'").join(links, "subject", "left")
    counts = outcomes.rollup("damage").agg(
        *alias_columns(
            users="count(*)",
            known_links="count_if(NOT is_decoy)",
            linked="count(is_true)",
            correct="count_if(is_true = 1)",
        )
    )
    metrics = alias_columns(
        precision="try_divide(correct, linked)",
        recall="try_divide(correct, known_links)",
    )
    return counts.withColumn("damage", coalesce_label("damage", labels.TOTAL)).select(
        "*", *metrics
    )
