"""Name-based record linkage of provider identifiers. Matches are only proposals; no table is modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from campanel.functions.text import name_key, strip
from campanel.operators.components import connected_components
from campanel.operators.edit_join import edit_distance_join
from campanel.operators.joins import lookup_join, stack
from campanel.sources.scratch import materialize

# Articles and legal suffixes, which appear inconsistently in provider names.
STOP_WORDS = ("the", "pty", "ltd", "limited")


def propose_provider_codes(staff_returns: DataFrame, providers: DataFrame) -> DataFrame:
    """Propose a provider for each staff code missing from the provider list, if exactly one matches by name."""
    orphans = lookup_join(
        staff_returns, providers.select("provider_code"), ["provider_code"], "anti"
    )
    orphan_names = orphans.groupBy(
        col("provider_code").alias("staff_code"), _name().alias("name")
    ).count()
    providers_by_name = providers.groupBy(_name().alias("name")).agg(
        count("*").alias("n_namesakes"),
        F.min(struct("provider_code", "prv")).alias("namesake"),
    )
    n_candidates = coalesce(F.sum("n_namesakes"), lit(0))
    proposal = when(n_candidates == 1, F.min("namesake"))
    return (
        lookup_join(orphan_names, providers_by_name, ["name"])
        .groupBy("staff_code")
        .agg(
            F.sum("count").alias("n_returns"),
            n_candidates.alias("n_candidates"),
            proposal["provider_code"].alias("proposed_code"),
            proposal["prv"].alias("proposed_prv"),
        )
    )


def match_register_names(providers: DataFrame, register: DataFrame) -> DataFrame:
    """Fuzzy-match the names of providers and register entries that have no ID match, up to an edit distance of 2."""
    provider_names = providers.select(
        "provider_code",
        strip(col("prv")).alias("register_id"),
        _name().alias("our_name"),
    )
    register_names = register.select(
        strip(col("provider_id")).alias("register_id"), _name().alias("their_name")
    )
    unmatched_providers = lookup_join(
        provider_names,
        register_names.select("register_id").distinct(),
        ["register_id"],
        "anti",
    )
    unmatched_entries = lookup_join(
        register_names,
        provider_names.select("register_id").distinct(),
        ["register_id"],
        "anti",
    )

    provider_names = materialize(unmatched_providers.drop("register_id"))
    register_names = materialize(
        unmatched_entries.filter(col("register_id").isNotNull()).distinct()
    )
    matches = (
        edit_distance_join(
            provider_names.select("our_name"), register_names.select("their_name")
        )
        .join(register_names, "their_name")
        .groupBy("our_name", "register_id")
        .agg(F.min("distance").alias("distance"))
    )
    return provider_names.join(matches, "our_name").select(
        "provider_code", "register_id", "distance"
    )


def build_identity_groups(
    providers: DataFrame, staff_returns: DataFrame, register: DataFrame
) -> DataFrame:
    """Group provider codes and regulator IDs into connected components, linked by a shared provider row or name.

    `group_id` is the minimum identifier in the group.
    """
    code = concat(lit("code:"), "provider_code")
    name = _name().alias("name")
    mentions = materialize(
        stack(
            [
                providers.select(code.alias("identifier"), name),
                providers.select(
                    _regulator_identifier("prv"), name, code.alias("same_row")
                ),
                staff_returns.select(code.alias("identifier"), name),
                register.select(_regulator_identifier("provider_id"), name),
            ]
        )
        .filter(col("identifier").isNotNull())
        .distinct()
    )
    # Link identifiers that share a name to one representative, which connects them without generating all pairs.
    representatives = mentions.groupBy("name").agg(
        F.min("identifier").alias("same_name")
    )
    edges = lookup_join(mentions, representatives, ["name"]).select(
        col("identifier").alias("a"), explode(array("same_row", "same_name")).alias("b")
    )
    components = connected_components(edges).withColumnRenamed("node", "identifier")
    members = materialize(
        lookup_join(
            mentions.select("identifier").distinct(), components, ["identifier"]
        ).withColumn("component", coalesce("component", "identifier"))
    )
    groups = members.groupBy("component").agg(
        F.min("identifier").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _name() -> Column:
    return name_key(col("provider_name"), STOP_WORDS)


def _regulator_identifier(column: str) -> Column:
    return concat(lit("prv:"), nullif(strip(col(column)), lit(""))).alias("identifier")
