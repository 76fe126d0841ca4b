"""Data-quality audits. Panel assembly does not fix bad data; these show what it silently drops, nulls or duplicates."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from campanel.functions.numeric import total
from campanel.functions.text import (
    true_condition_names,
    strip,
    extract_words_containing,
)
from campanel.operators.composition import top_column_names
from campanel.operators.joins import broadcast_if_small, lookup_join, stack
from campanel.plans.decisions import (
    DEFAULT_RULES,
    KeywordRules,
    flag_decisions,
    keyword_flags,
    parse_outcomes,
    provider_id,
    get_yearly_decision_outcomes,
)
from campanel.plans.load import (
    CITIZENSHIP_SUM_COLUMNS,
    FIELDS,
    LEVEL_SUM_COLUMNS,
    has_listed_field,
    pivot_load_by_field,
)
from campanel.plans.panel import get_survivor_ids
from campanel.plans.providers import get_named_providers
from campanel.plans.rates import (
    COHORT_SERIES,
    FIRST_YEAR,
    RATE_SOURCES,
    get_rate_series,
)
from campanel.plans.staffing import (
    FIGURES,
    PLAUSIBLE_SESSIONAL_PROP,
    sessional_prop,
    select_staff_figures,
)
from campanel.sources.extracts import Extracts

# The words each flag is intended to match. A match inside any other word is a false positive.
INTENDED_WORDS = {
    "dec_rejected": (
        "reject rejects rejected rejecting rejection rejections not cannot "
        "cancel registration registrations accreditation accreditations"
    ).split(),
    "dec_condition": "condition conditions conditional conditionally".split(),
    "dec_staff_ratio": "staff ratio ratios SSR SSRs".split(),
    "dec_sessional": "sessional sessionals casual casuals casualised casualisation".split(),
    "dec_attrition": ["attrition"],
    "dec_progress": "success successes progress progressing progression".split(),
}


def check_load_lines(load_lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Add `reasons`: comma-separated failed checks that would exclude a load line from the panel, empty if none."""
    code_year = col("code_year")
    provider_code = col("provider_code")
    ref_year = col("ref_year")
    checks = {
        "missing_key": code_year.isNull() | provider_code.isNull() | ref_year.isNull(),
        "key_mismatch": code_year != concat(provider_code, lit("-"), ref_year),
        "unknown_provider": col("_unknown"),
        "missing_load": col("eftsl").isNull(),
        "unlisted_field": ~has_listed_field().eqNullSafe(True),
    }
    reasons = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    # There are far fewer unknown codes than providers, so they can usually be broadcast to avoid shuffling load lines.
    unknown = (
        load_lines.select("provider_code")
        .distinct()
        .join(providers, "provider_code", "anti")
    )
    joined = lookup_join(
        load_lines,
        broadcast_if_small(unknown.withColumn("_unknown", lit(True))),
        ["provider_code"],
    )
    return joined.withColumn("reasons", reasons).drop("_unknown")


def control_totals(
    sources: Mapping[str, DataFrame],
    series: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Compute row counts, null counts and control totals per source column, for reconciliation with the data supplier.

    A control total is the sum of a column's numeric values or string lengths. `series` maps a series name to a source
    and one of its `cohort` values. These series are reported instead of their source and computed in a single scan.
    """
    amount_templates = {
        "string": "length(`{}`)",
        "int": "`{}`",
        "bigint": "`{}`",
        "double": "`{}`",
    }
    output_columns = (
        "source_name",
        "column_name",
        "n_rows",
        "n_missing",
        "control_total",
    )
    totals = []
    for source_name, df in sources.items():
        filters = {
            name: f"cohort = '{cohort}'"
            for name, (src, cohort) in (series or {}).items()
            if src == source_name
        }
        column_types = df.drop("cohort").dtypes if filters else df.dtypes
        struct_exprs = []
        for name, condition in (filters or {source_name: "true"}).items():
            filter_sql = f"FILTER (WHERE {condition})"
            for column, data_type in column_types:
                counts_sql = f"count(*) {filter_sql}, count(*) {filter_sql} - count(`{column}`) {filter_sql}"
                amount_sql = amount_templates.get(data_type, "").format(column)
                total_sql = (
                    f"coalesce(sum(double({amount_sql})) {filter_sql}, 0)"
                    if amount_sql
                    else "double(NULL)"
                )
                struct_exprs.append(
                    f"struct('{name}', '{column}', {counts_sql}, {total_sql})"
                )
        column_stats = df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns")
        totals.append(column_stats.select(inline("columns").alias(*output_columns)))
    return stack(totals)


def reconcile_load(load_lines: DataFrame) -> DataFrame:
    """Reconcile each provider-year's total load with the subtotals used for field, level and citizenship shares."""
    levels = list(LEVEL_SUM_COLUMNS)
    citizenships = list(CITIZENSHIP_SUM_COLUMNS)
    filters = {
        "total_eftsl": lit(True),
        "field_eftsl": has_listed_field(),
        "level_eftsl": strip(col("course_level"), levels).isin(levels),
        "citizenship_eftsl": strip(col("citizenship"), citizenships).isin(citizenships),
    }
    totals = (
        load_lines.withColumns(
            {f"in_{name}": condition for name, condition in filters.items()}
        )
        .groupBy("code_year")
        .agg(
            F.count("*").alias("n_lines"),
            *(total("eftsl", where=f"in_{name}").alias(name) for name in filters),
        )
    )
    return totals.withColumn("is_reconciled", least(*filters) == greatest(*filters))


def check_staff_returns(staff_returns: DataFrame, load_lines: DataFrame) -> DataFrame:
    """Validate staff returns, producing one row per staff return and failed check."""
    all_fte = col("all_fte")
    failed_checks = true_condition_names(
        {
            "missing_figure": greatest(*(col(column).isNull() for column in FIGURES)),
            "negative_figure": least(*FIGURES) < 0,
            "no_staff": all_fte == 0,
            "salaried_above_all": col("salaried_fte") > all_fte,
            "senior_above_all": col("senior_fte") > all_fte,
            "implausible_share": ~sessional_prop().between(*PLAUSIBLE_SESSIONAL_PROP),
            "count_suppressed": ~col("tab3_senior_headcount").rlike(r"\A[0-9]+\z"),
            "no_load": col("has_load").isNull(),
        }
    )
    load_keys = (
        load_lines.select("code_year").distinct().withColumn("has_load", lit(True))
    )
    return (
        select_staff_figures(
            staff_returns, "provider_code", "ref_year", "tab3_senior_headcount"
        )
        .join(load_keys, "code_year", "left")
        .select(
            "code_year",
            explode(failed_checks).alias("check_name"),
            "provider_code",
            "ref_year",
        )
    )


def check_rates(rates: DataFrame) -> DataFrame:
    """Return rate families with a rate outside [0, 100], or an overall rate not between the two cohort rates."""
    cohorts = ("all", "dom", "int")
    family_structs = [
        struct(
            lit(family).alias("rate_family"),
            *(col(f"{family}_{cohort}").alias(f"rate_{cohort}") for cohort in cohorts),
        )
        for family in ("success", "attrition")
    ]
    overall, domestic, international = columns = [
        col(f"rate_{cohort}") for cohort in cohorts
    ]
    below = (overall < domestic) & (overall < international)
    above = (overall > domestic) & (overall > international)
    checks = {
        "out_of_range": (least(*columns) < 0) | (greatest(*columns) > 100),
        "outside_cohorts": below | above,
    }
    return (
        rates.select(
            "code_year", "provider_code", "ref_year", inline(array(*family_structs))
        )
        .withColumns({name: failed.eqNullSafe(True) for name, failed in checks.items()})
        .filter(greatest(*checks))
    )


def find_orphan_keys(extracts: Extracts) -> DataFrame:
    """Return each extract's unmatched provider keys, flagging those that would match if `prv` were stripped."""
    code_sources = ("student_load", "success_overall", "academic_staff")
    extracts.require("providers", "regulator_outcomes", *code_sources)
    providers = extracts["providers"]

    codes = stack(
        [
            extracts[name].select(lit(name).alias("source_table"), "provider_code")
            for name in code_sources
        ]
    )
    orphan_codes = (
        codes.dropna()
        .groupBy("source_table", "provider_code")
        .count()
        .join(providers, "provider_code", "anti")
        .select(
            "source_table", col("provider_code").cast("string"), "count", lit(False)
        )
    )

    prv = col("prv")
    padded_ids = (
        providers.filter(strip(prv) != prv).select(strip(prv).alias("prv")).distinct()
    )
    orphan_ids = (
        _count_outcomes_by_provider(extracts["regulator_outcomes"])
        .dropna()
        .join(providers.select("prv").distinct(), "prv", "anti")
        .join(padded_ids.withColumn("padded", lit(True)), "prv", "left")
        .select(
            lit("regulator_outcomes"), "prv", "n_outcomes", col("padded").isNotNull()
        )
    )
    return orphan_codes.union(orphan_ids).toDF(
        "source_table", "key_value", "n_rows", "matches_if_stripped"
    )


def find_duplicate_keys(extracts: Extracts) -> DataFrame:
    """Return the duplicate keys in each source. `n_versions` is 1 for exact duplicates and higher for conflicts."""
    extracts.require("providers", "provider_register", *RATE_SOURCES)
    overall_success = extracts["success_overall"].withColumnRenamed(
        "success_rate", "success_all"
    )
    sources = {
        name: series.withColumnsRenamed({"code_year": "key_value", name: "rate"})
        for name, series in {
            **get_rate_series(extracts),
            "success_all": overall_success,
        }.items()
    }
    # Provider codes are unique, so the code alone distinguishes provider rows.
    sources["providers"] = extracts["providers"].selectExpr(
        "prv AS key_value", "provider_code"
    )
    sources["provider_register"] = extracts["provider_register"].withColumnRenamed(
        "provider_id", "key_value"
    )

    combined_df = stack(
        [
            source.withColumn("source_name", lit(name))
            for name, source in sources.items()
        ]
    )
    return (
        combined_df.filter(col("key_value").isNotNull())
        .groupBy(*combined_df.columns)
        .count()
        .groupBy("source_name", "key_value")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
    )


def register_coverage(outcomes: DataFrame, register: DataFrame) -> DataFrame:
    """Count register and outcome rows for every provider id in either source. Null ids are grouped into one row."""
    register_counts = register.groupBy("provider_id").agg(
        F.min("provider_name").alias("provider_name"),
        F.count("*").alias("n_register_rows"),
    )
    status = (
        when(col("n_outcomes").isNull(), "register_only")
        .when(col("n_register_rows").isNull(), "outcomes_only")
        .otherwise("both")
    )
    return (
        register_counts.join(
            _count_outcomes_by_provider(outcomes),
            col("provider_id").eqNullSafe(col("prv")),
            "full",
        )
        .withColumns({"prv": coalesce("prv", "provider_id"), "match_status": status})
        .select("prv", "provider_name", "match_status", "n_register_rows", "n_outcomes")
        .fillna(0)
    )


def keyword_hits(outcomes: DataFrame, rules: KeywordRules = DEFAULT_RULES) -> DataFrame:
    """Return the whole words matched by each single-word rule fragment, with occurrence and outcome row counts."""
    fragments_by_column = {
        "outcome_text": [
            *rules.condition,
            *(fragment for topic in rules.topics.values() for fragment in topic),
        ],
        "description": [
            *rules.condition,
            *rules.rejected_description,
            *rules.extension,
        ],
    }
    hits = []
    for column, fragments in fragments_by_column.items():
        fragments = [fragment for fragment in fragments if fragment.isalpha()]
        # Explode each row's words (to count occurrences) followed by its distinct words (to count rows).
        is_occurrence = col("place") < size("words")
        counts = (
            (outcomes if column in outcomes.columns else parse_outcomes(outcomes))
            .select(extract_words_containing(col(column), fragments).alias("words"))
            .select(
                "words",
                posexplode(concat("words", array_distinct("words"))).alias(
                    "place", "word"
                ),
            )
            .groupBy("word")
            .agg(
                count_if(is_occurrence).alias("n_uses"),
                count_if(~is_occurrence).alias("n_rows"),
            )
        )
        matches = true_condition_names(
            {fragment: col("word").contains(fragment) for fragment in fragments}
        )
        hits.append(
            counts.select(
                lit(column).alias("source_column"),
                explode(matches).alias("fragment"),
                "*",
            )
        )
    return stack(hits)


def keyword_false_positives(
    outcomes: DataFrame, intended: Mapping[str, Sequence[str]] = INTENDED_WORDS
) -> DataFrame:
    """Count flagged decisions and false positives (no match in an intended word) per decision type and flag."""
    strict_flags = keyword_flags(replace(DEFAULT_RULES, intended_words=intended))
    counts = [
        struct(
            lit(flag).alias("flag"),
            count_if(flag).alias("n_flagged"),
            count_if(col(flag) & ~is_strict_match).alias("n_false"),
        )
        for flag, is_strict_match in strict_flags.items()
    ]
    return (
        flag_decisions(outcomes)
        .groupBy("decision_type")
        .agg(array(*counts).alias("counts"))
        .select("decision_type", inline("counts"))
        .withColumn("false_share", try_divide("n_false", "n_flagged"))
    )


def row_funnel(extracts: Extracts) -> DataFrame:
    """Count the rows and provider-years remaining after each stage of panel assembly.

    Row counts are derived by multiplying each join's match counts, so the audit stays cheap even when
    duplicate join keys would cause a row explosion in the panel itself.
    """
    factors = {
        "source": [col("n_source")],
        f"after_{FIRST_YEAR - 1}": [
            (col("ref_year") >= FIRST_YEAR).eqNullSafe(True).cast("int")
        ],
        "rates": [greatest(name, lit(1)) for name in COHORT_SERIES],
        "named_provider": [col("named").isNotNull().cast("int")],
        "panel": [coalesce("n_top_fields", lit(1))],
        "survivors": [col("surviving").isNotNull().cast("int")],
        "decisions": [coalesce("n_verdicts", lit(1))],
    }
    # Multiply left to right so a filtered-out row's count stays 0, regardless of how many matches its key has.
    stage_counts = list(
        accumulate(
            factors.values(), lambda acc, stage: prod(stage, start=acc), initial=1
        )
    )[1:]
    per_key = _join_match_counts(extracts).groupBy("code_year")
    per_key = per_key.agg(
        *(
            F.sum(count).alias(stage)
            for stage, count in zip(factors, stage_counts, strict=True)
        )
    )

    summaries = []
    previous_count = lit(None).cast("bigint")
    for stage_no, stage in enumerate(factors, start=1):
        n_rows = coalesce(F.sum(stage), lit(0))
        summaries.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                n_rows.alias("n_rows"),
                F.count(when(col(stage) > 0, col("code_year"))).alias("n_keys"),
                (n_rows - previous_count).alias("row_change"),
            )
        )
        previous_count = n_rows
    return per_key.agg(array(*summaries).alias("stages")).select(inline("stages"))


def _join_match_counts(extracts: Extracts) -> DataFrame:
    """Return the distinct keys of the overall success series, with match counts and flags for the panel's joins."""
    extracts.require("providers", "student_load", "regulator_outcomes", *RATE_SOURCES)
    series = get_rate_series(extracts)
    count_exprs = [
        count_if(col("series") == name).alias(name) for name in COHORT_SERIES
    ]
    series_counts = (
        stack(
            [
                series[name].select("code_year", lit(name).alias("series"))
                for name in COHORT_SERIES
            ]
        )
        .groupBy("code_year")
        .agg(*count_exprs)
    )
    top_field_counts = (
        pivot_load_by_field(extracts["student_load"])
        .withColumn("largest", greatest(*FIELDS))
        .select(
            "code_year",
            greatest(size(top_column_names(FIELDS, "largest")), lit(1)).alias(
                "n_top_fields"
            ),
        )
    )
    providers = lookup_join(
        get_named_providers(extracts["providers"]).select(
            "provider_code", "prv", lit(True).alias("named")
        ),
        get_survivor_ids(extracts).withColumn("surviving", lit(True)),
        ["prv"],
    )
    yearly_outcomes = get_yearly_decision_outcomes(
        extracts["regulator_outcomes"]
    ).groupBy("prv", "ref_year")

    keys = (
        series["success_all"]
        .groupBy("code_year", "provider_code", "ref_year")
        .agg(F.count("*").alias("n_source"))
    )
    keys = lookup_join(keys, providers, ["provider_code"])
    keys = lookup_join(
        keys, yearly_outcomes.agg(F.count("*").alias("n_verdicts")), ["prv", "ref_year"]
    )
    return lookup_join(
        lookup_join(keys, series_counts, ["code_year"]), top_field_counts, ["code_year"]
    )


def _count_outcomes_by_provider(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(provider_id()).agg(F.count("*").alias("n_outcomes"))
