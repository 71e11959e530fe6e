"""Entity resolution for travellers who are recorded inconsistently across trips.

Neither the masked CPF number nor the name is unique on its own. The match rules are:

``same_number_and_name``
    The CPF digits match, and so do the names after normalising case, accents, garbled encoding
    and punctuation.
``similar_name``
    The digits match and the names are one typo apart, directly or through other spellings.
``only_person_with_name``, ``only_person_with_number``
    One identifier is missing, and the other matches exactly one person. The record's agency is
    searched first, then all agencies.
``only_person_with_similar_name``
    The number is missing and the name has no exact match, but is one typo from exactly one person's.
``unmatched``
    One identifier is missing and the other has no unique match. It is treated as a separate person.
``anonymous``
    Both identifiers are missing or redacted. No person is assigned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem import schema as c
from perdiem.functions.money import round_cents
from perdiem.functions.names import comparable_name
from perdiem.operators.frames import top_n
from perdiem.operators.graph import linked_groups
from perdiem.operators.joins import find_hot_keys, salted_join
from perdiem.operators.sieve import BloomFilter
from perdiem.plans.metrics import TOP_LIST_SIZE, spend_by
from perdiem.workspace import ScratchDirectory, truncate_lineage

# The publisher's placeholders for missing or redacted names, in normalised form.
PLACEHOLDER_NAMES = ("", "identidade reservada", "sem informacao")


def _identity_key() -> Column:
    digits = F.regexp_replace(c.CPF, "[^0-9]", "")
    name = F.col("comparable_name")
    return F.struct(
        F.nullif(digits, F.lit("")).alias("number"),
        F.when(~name.isin(*PLACEHOLDER_NAMES), name).alias("name"),
    )


def _with_deletion_variants(rows: DataFrame, name: str = "clues.name") -> DataFrame:
    """Explode each name into itself and its single-character deletions, in column ``remainder``."""
    exploded = rows.withColumn(
        "dropped", F.explode(F.sequence(F.lit(1), F.length(name) + 1))
    )
    char, next_char = (
        F.substring(name, F.col("dropped") + offset, 1) for offset in (0, 1)
    )
    # Deleting either of two identical adjacent characters produces the same variant.
    exploded = exploded.filter(
        (char != next_char) | (F.col("dropped") > F.length(name))
    )
    return exploded.withColumn(
        "remainder", F.overlay(name, F.lit(""), "dropped", 1)
    ).drop("dropped")


def _build_misspelling_map(complete_df: DataFrame) -> DataFrame:
    """Map identity keys (``clues``) that differ by typos to their group's minimum key (``least``).

    Two names that differ by a substitution, deletion or transposition become equal when at most one
    character is deleted from each. Linking on that shared deletion variant avoids pairwise
    comparison, however many names share a number. Few variants are shared, and only hashes are
    shuffled for the rest.
    """
    number = F.col("clues.number")
    name = F.col("clues.name")
    spellings = complete_df.select("clues", number).distinct()
    has_multiple_names = (F.min(F.xxhash64(name)) != F.max(F.xxhash64(name))).alias(
        "several"
    )
    shared_numbers = (
        spellings.groupBy("number").agg(has_multiple_names).filter("several")
    )
    candidates = salted_join(
        spellings, shared_numbers, "number", find_hot_keys(spellings, "number")
    )
    with ScratchDirectory(complete_df.sparkSession) as scratch:
        variants = _with_deletion_variants(
            scratch.store(candidates.select("clues"))
        ).select("clues", F.struct(number, "remainder").alias("remainder"))
        shared_variants, _ = BloomFilter(
            scratch, variants, ["remainder"], repeated=True
        ).split(variants)
        return linked_groups(shared_variants, "clues", "remainder").select(
            "clues", "least"
        )


def _match_complete(complete_df: DataFrame) -> DataFrame:
    hot_keys = find_hot_keys(complete_df, "clues")
    is_fuzzy_match = F.col("least").isNotNull()
    return salted_join(
        complete_df, _build_misspelling_map(complete_df), "clues", hot_keys, "left"
    ).select(
        *complete_df.columns,
        F.coalesce("least", "clues").alias("person"),
        F.when(is_fuzzy_match, "similar_name")
        .otherwise("same_number_and_name")
        .alias("match_rule"),
    )


def _aggregate_candidates(candidates: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the minimum (``first``) and maximum (``last``) candidate person in each scope."""
    key = F.struct(*scope).alias("scope")
    return candidates.groupBy(key).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _find_fuzzy_candidates(
    partial_df: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return records with no exact name match, and candidates sharing a deletion variant with them.

    Only these records need fuzzy matching. Variants are many times larger than the names, so they
    are generated once per distinct name and Bloom-filtered before the shuffle.
    """
    name = F.col("clues.name")
    candidates = candidates.select(name, c.AGENCY, "first", "last")
    named_df = (
        partial_df.filter(name.isNotNull()).select("clues", c.AGENCY, name).distinct()
    )
    with ScratchDirectory(partial_df.sparkSession) as scratch:
        known_names = scratch.store(candidates.select("name").distinct())
        unmatched_df = truncate_lineage(
            named_df.join(known_names, "name", "left_anti").drop("name")
        )
        probes = _with_deletion_variants(unmatched_df).select("remainder")
        bloom_hits, _ = BloomFilter(scratch, probes, ["remainder"]).split(
            _with_deletion_variants(known_names, "name")
        )
        similar_names = bloom_hits.join(probes.distinct(), "remainder", "left_semi")
        fuzzy_candidates = salted_join(
            candidates, similar_names, "name", find_hot_keys(candidates, "name")
        )
        return unmatched_df, truncate_lineage(fuzzy_candidates.drop("name"))


def _match_similar_names(
    unmatched_df: DataFrame, candidates: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Join each unmatched name to the candidates whose name is one typo away."""
    names = unmatched_df.select("clues", *scope_cols).distinct()
    probes = _with_deletion_variants(names).withColumn(
        "scope", F.struct("remainder", *scope_cols)
    )
    candidate_bounds = _aggregate_candidates(candidates, ["remainder", *scope_cols])
    return salted_join(
        probes, candidate_bounds, "scope", find_hot_keys(probes, "scope")
    )


def _match_partial(partial_df: DataFrame, people: DataFrame) -> DataFrame:
    """Match incomplete records using the first of four lookups that returns any candidates.

    An ambiguous result stays unmatched instead of falling through to the next lookup.
    """
    candidates = people.selectExpr(
        "clues", c.AGENCY, "person AS first", "person AS last"
    )
    null_string = F.lit(None).cast("string")
    partial_keys = F.array(
        *(F.col("clues").withField(field, null_string) for field in ("number", "name"))
    )
    bloom_filter = BloomFilter(
        ScratchDirectory(partial_df.sparkSession), partial_df, ["clues"]
    )
    exact_candidates, _ = bloom_filter.split(
        candidates.withColumn("clues", F.explode(partial_keys))
    )
    unmatched_df, fuzzy_candidates = _find_fuzzy_candidates(partial_df, candidates)

    matched_df = partial_df
    for scope_name, scope_cols in {"in_agency": [c.AGENCY], "anywhere": []}.items():
        key = F.struct("clues", *scope_cols).alias("scope")
        hot_keys = find_hot_keys(partial_df.select(key), "scope")
        matched_df = matched_df.withColumn("scope", key)
        lookups = {
            "same": exact_candidates,
            "similar": _match_similar_names(unmatched_df, fuzzy_candidates, scope_cols),
        }
        for match_type, matches in lookups.items():
            candidate_bounds = _aggregate_candidates(matches, ["clues", *scope_cols])
            candidate_bounds = candidate_bounds.select(
                "scope", F.struct("first", "last").alias(f"{match_type}_{scope_name}")
            )
            matched_df = salted_join(
                matched_df, candidate_bounds, "scope", hot_keys, "left"
            )

    candidate_bounds = F.coalesce(
        "same_in_agency", "same_anywhere", "similar_in_agency", "similar_anywhere"
    )
    unique_match = F.when(
        candidate_bounds["first"] == candidate_bounds["last"], candidate_bounds["first"]
    )
    number_missing = F.col("clues.number").isNull()
    name_missing = F.col("clues.name").isNull()
    rule = (
        F.when(number_missing & name_missing, "anonymous")
        .when(unique_match.isNull(), "unmatched")
        .when(F.isnull("same_anywhere"), "only_person_with_similar_name")
        .when(number_missing, "only_person_with_name")
        .otherwise("only_person_with_number")
    )
    person = F.when(~(number_missing & name_missing), F.coalesce(unique_match, "clues"))
    return matched_df.select(
        *partial_df.columns, person.alias("person"), rule.alias("match_rule")
    )


def match_identities(trips: DataFrame) -> DataFrame:
    """Assign a ``person_id`` and ``match_rule`` to each distinct CPF, name and agency combination.

    Each row also includes its spend and trip count, so per-person totals need no further join.
    """
    records = truncate_lineage(
        spend_by(trips, c.CPF, c.NAME, c.AGENCY)
        .withColumn("comparable_name", comparable_name(F.col(c.NAME)))
        .withColumn("clues", _identity_key())
        .drop("comparable_name")
    )
    is_complete = F.col("clues.number").isNotNull() & F.col("clues.name").isNotNull()
    people = truncate_lineage(_match_complete(records.filter(is_complete)))
    return people.unionByName(
        _match_partial(records.filter(~is_complete), people)
    ).select(
        c.CPF,
        c.NAME,
        c.AGENCY,
        F.sha2(F.to_json("person"), 256).alias("person_id"),
        "match_rule",
        c.SPEND,
        c.TRIP_COUNT,
    )


def rank_people_by_spend(identities: DataFrame, size: int = TOP_LIST_SIZE) -> DataFrame:
    """Rank people by total spend across spellings, showing their most frequent CPF and name."""
    most_frequent = F.max(F.struct(c.TRIP_COUNT, c.CPF, c.NAME))
    people = (
        identities.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            most_frequent[c.CPF].alias(c.CPF),
            most_frequent[c.NAME].alias(c.NAME),
            F.count_distinct(F.struct(c.CPF, c.NAME)).alias("spellings"),
            F.sum(c.SPEND).alias(c.SPEND),
            F.sum(c.TRIP_COUNT).alias(c.TRIP_COUNT),
        )
    )
    return top_n(people, [round_cents(F.col(c.SPEND)).desc(), "person_id"], size)
