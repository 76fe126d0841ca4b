"""Extract decisions from the regulator's published outcomes and flag the adverse ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, greatest, inline, struct

from campanel.functions.text import (
    contains_any,
    drop_last_tokens,
    last_token,
    mask_words_except,
    strip,
    parse_whole_number,
    mask_words,
)
from campanel.operators.joins import lookup_join, repeat_rows
from campanel.sources.schemas import SourceError

DECISION_TYPES = (
    "Registration",
    "Re-registration",
    "Accreditation",
    "Re-accreditation",
)
COUNT_KEYS = ["prv", "ref_year", "decision_type"]

_DATE_TOKENS = 3


@dataclass(frozen=True)
class KeywordRules:
    """Case-sensitive substrings used to flag decisions. They also match inside words, except in `ignored_words`.

    A flag with an entry in `intended_words` is set only by matches within those words.
    """

    extension: Sequence[str]
    rejected_description: Sequence[str]
    rejected_course: Sequence[str]
    condition: Sequence[str]
    topics: Mapping[str, Sequence[str]]
    ignored_words: Sequence[str] = ()
    intended_words: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def flags(self) -> list[str]:
        return ["dec_rejected", "dec_condition", *self.topics]


# Substrings used for the published flags. Most omit the first letter to match both capitalised and lowercase forms.
DEFAULT_RULES = KeywordRules(
    extension=("Exten", "exten"),
    rejected_description=(
        "reject",
        "Reject",
        "not",
        "Not",
        "Cancel r",
        "cancel r",
        "Cancel a",
        "cancel a",
    ),
    rejected_course=("reject", "Reject"),
    condition=("ondition",),
    topics={
        "dec_staff_ratio": ("staff ratio", "SSR"),
        "dec_sessional": ("essional", "asual"),
        "dec_attrition": ("ttrition",),
        "dec_progress": ("uccess", "rogress"),
    },
)


def provider_id() -> Column:
    """Return an outcome's provider id stripped of surrounding whitespace, as `prv`. Case is preserved."""
    return strip(col("provider_id")).alias("prv")


def parse_outcomes(outcomes: DataFrame) -> DataFrame:
    """Add the cleaned provider id `prv`, and split the title into `description`, `year_text` and `ref_year`.

    Titles are expected to end in day, month and year. `ref_year` is null if the last token is not a whole number.
    """
    title = col("title")
    parts = struct(
        drop_last_tokens(title, _DATE_TOKENS).alias("description"),
        last_token(title).alias("year_text"),
    )
    # Use `inline`: with a plain alias, Spark would re-evaluate the regexes for every filter predicate on these fields.
    parsed = outcomes.select("*", provider_id(), inline(array(parts)))
    return parsed.withColumn("ref_year", parse_whole_number(col("year_text")))


def keyword_flags(rules: KeywordRules) -> dict[str, Column]:
    """Build the flag expressions for parsed outcomes, keyed by flag name.

    If `outcome_text` is null, the topic flags are null and `dec_condition` is false, regardless of the title.
    """

    def matches(flag: str, column: str, fragments: Sequence[str]) -> Column:
        text = mask_words(col(column), rules.ignored_words)
        if flag in rules.intended_words:
            return contains_any(text, fragments) & contains_any(
                mask_words_except(text, rules.intended_words[flag]), fragments
            )
        return contains_any(text, fragments)

    course_rejected = matches(
        "dec_rejected", "course_id", rules.rejected_course
    ).eqNullSafe(True)
    in_title, in_text = (
        matches("dec_condition", name, rules.condition)
        for name in ("description", "outcome_text")
    )
    return {
        "dec_rejected": matches(
            "dec_rejected", "description", rules.rejected_description
        )
        | course_rejected,
        "dec_condition": col("outcome_text").isNotNull() & (in_title | in_text),
        **{
            flag: matches(flag, "outcome_text", fragments)
            for flag, fragments in rules.topics.items()
        },
    }


def flag_decisions(
    outcomes: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to registration and accreditation decisions, excluding extensions, and add the keyword flags.

    A decision is negative if it is a rejection or imposes conditions.
    """
    decisions = (
        outcomes.filter(col("outcome_type") == "Decision")
        .withColumn("decision_type", strip(col("decision_type"), DECISION_TYPES))
        .filter(col("decision_type").isin(*DECISION_TYPES))
    )
    return (
        parse_outcomes(decisions)
        .filter(
            ~contains_any(
                mask_words(col("description"), rules.ignored_words), rules.extension
            )
        )
        .withColumns(keyword_flags(rules))
        .withColumn("dec_negative", col("dec_rejected") | col("dec_condition"))
    )


def find_duplicate_listings(register: DataFrame) -> DataFrame:
    """Return the register's duplicate provider ids (typically few) as `prv`, with their row counts as `listings`."""
    listing_counts = register.groupBy(col("provider_id").alias("prv")).agg(
        count("*").alias("listings")
    )
    return listing_counts.filter(col("listings") > 1)


def decision_flags(
    outcomes: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Return each flagged decision once per register listing of its provider, or once if the provider is unlisted."""
    columns = [
        "outcome_id",
        "prv",
        "year_text",
        "decision_type",
        "dec_negative",
        *rules.flags,
    ]
    duplicate_listings = find_duplicate_listings(register)
    decisions = _with_listing_count(
        flag_decisions(outcomes, rules).select(*columns), duplicate_listings
    )
    max_listings = duplicate_listings.agg(F.max("listings")).first()[0] or 1
    return repeat_rows(decisions, col("listings"), at_most=max_listings).select(
        *columns
    )


def aggregate_decision_flags(
    outcomes: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Count the flags per provider id, year and decision type. Supports batch and streaming DataFrames."""
    conditions = {
        "dec_any_adverse": greatest(*rules.flags),
        "dec_formal_adverse": col("dec_negative"),
        **{flag: col(flag) for flag in rules.flags},
    }
    counts = [count_if(flag).alias(name) for name, flag in conditions.items()]
    return (
        flag_decisions(outcomes, rules)
        .groupBy(*COUNT_KEYS)
        .agg(*counts)
        .dropna(subset=COUNT_KEYS)
    )


def weight_by_listings(counts: DataFrame, duplicate_listings: DataFrame) -> DataFrame:
    """Multiply counts by the provider's listing count from `find_duplicate_listings`, without duplicating rows."""
    count_columns = [column for column in counts.columns if column not in COUNT_KEYS]
    weighted_counts = [
        (col(column) * col("listings")).alias(column) for column in count_columns
    ]
    return _with_listing_count(counts, duplicate_listings).select(
        *COUNT_KEYS, *weighted_counts
    )


def decision_counts(
    outcomes: DataFrame, register: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Return per-flag counts of the `decision_flags` rows that have a provider id and a parseable year."""
    return weight_by_listings(
        aggregate_decision_flags(outcomes, rules), find_duplicate_listings(register)
    )


def get_yearly_decision_outcomes(
    outcomes: DataFrame, rules: KeywordRules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Return the distinct `dec_negative` values per provider id and year: one row, or two if both values occur.

    Decisions without a parseable year are dropped (see `undated_decisions`), or raise `SourceError` if `strict`.
    """
    if strict and (
        undated := undated_decisions(outcomes, rules).select("title").first()
    ):
        raise SourceError(
            f"a decision has no readable year in its title: {undated.title!r}"
        )
    decisions = flag_decisions(outcomes, rules).select(
        "prv", "ref_year", "dec_negative"
    )
    return decisions.dropna(subset=["prv", "ref_year"]).distinct()


def undated_decisions(
    outcomes: DataFrame, rules: KeywordRules = DEFAULT_RULES
) -> DataFrame:
    """Return the decisions excluded from yearly aggregates because their title does not end in a year."""
    undated = flag_decisions(outcomes, rules).filter(col("ref_year").isNull())
    return undated.select(*outcomes.columns, "year_text", "dec_negative")


def _with_listing_count(df: DataFrame, duplicate_listings: DataFrame) -> DataFrame:
    return lookup_join(df, duplicate_listings, ["prv"]).fillna({"listings": 1})
