"""Student load features, measured in equivalent full-time student load (EFTSL).

The load lines are by far the largest extract. `aggregate_load` reduces them in one scan and one shuffle, using
map-side aggregation so that large providers do not cause skew. Every feature is a projection of that result,
and Spark prunes the aggregates that the projection does not use. The streaming jobs share this code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, lit, nullif, try_divide, when

from campanel.functions.numeric import row_total, share_of_sum, total
from campanel.functions.text import recode, strip
from campanel.operators.composition import with_composition_metrics

# Maps each broad field of education (BFOE) label in the extracts to its short code.
FIELD_CODES = {
    "01 Natural and Physical Sciences": "nat_phys_sci",
    "02 Information Technology": "info_tech",
    "03 Engineering and Related Technologies": "engineering",
    "04 Architecture and Building": "arch_build",
    "05 Agriculture, Environmental and Related Studies": "agri_env",
    "06 Health": "health",
    "07 Education": "education",
    "08 Management and Commerce": "mge_com",
    "09 Society and Culture": "soc_cult",
    "10 Creative Arts": "creat_art",
    "11 Food, Hospitality and Personal Services": "food_hosp",
    "12 Mixed Field Programmes": "mixed",
    "13 Non-award courses": "non_award",
}
FIELDS = list(FIELD_CODES.values())

# Labels used in the postgraduate and international shares, mapped to their sum column names.
LEVEL_SUM_COLUMNS = {"Undergrad": "undergrad", "Postgrad by course": "postgrad"}
CITIZENSHIP_SUM_COLUMNS = {"Domestic": "domestic", "International": "international"}

# Panel names for the columns that `with_composition_metrics` adds.
FIELD_MIX_NAMES = {
    "leader": "primary_bfoe",
    "total": "eftsl_sum",
    "leader_share": "primary_bfoe_prop",
    "entropy": "bfoe_entropy",
    "gini_impurity": "bfoe_gini_impurity",
}


def has_listed_field() -> Column:
    """Check whether a line's field label is in `FIELD_CODES`. Matching is case- and whitespace-sensitive."""
    return col("primary_bfoe").isin(*FIELD_CODES)


def field_code() -> Column:
    """Return the short code of a line's field as `bfoe`, or null if the field is not listed."""
    return recode(col("primary_bfoe"), FIELD_CODES).alias("bfoe")


def aggregate_load(
    lines: DataFrame,
    keys: Sequence[str | Column] = ("code_year",),
    by_field: bool = True,
) -> DataFrame:
    """Sum the load per key: in total, by course level, by citizenship and, if `by_field` is set, by field.

    Also counts all lines and the non-null labels in each breakdown column. Duplicate and negative lines are included.
    """
    breakdowns = {
        "course_level": LEVEL_SUM_COLUMNS,
        "citizenship": CITIZENSHIP_SUM_COLUMNS,
    }
    stripped = lines.withColumns(
        {
            column: strip(col(column), list(aliases))
            for column, aliases in breakdowns.items()
        }
    )
    if by_field:
        breakdowns["primary_bfoe"] = FIELD_CODES

    agg_exprs = [count("*").alias("n_lines"), total("eftsl").alias("total_eftsl")]
    for column, aliases in breakdowns.items():
        agg_exprs.append(count(column).alias(f"n_{column}"))
        agg_exprs.extend(
            total("eftsl", where=f"{column} = '{label}'").alias(name)
            for label, name in aliases.items()
        )
    return stripped.groupBy(*keys).agg(*agg_exprs)


def aggregate_load_by_provider_year(
    lines: DataFrame, by_field: bool = True
) -> DataFrame:
    """Apply `aggregate_load` per `code_year`, excluding lines with a null key."""
    return aggregate_load(lines.filter(col("code_year").isNotNull()), by_field=by_field)


def postgrad_prop() -> Column:
    """Return the postgraduate coursework share, `postgrad / (postgrad + undergrad)`. Other levels are excluded."""
    return share_of_sum(col("postgrad"), col("undergrad"))


def int_prop() -> Column:
    """International load as a share of that and domestic load. Other labels are left out."""
    return share_of_sum(col("international"), col("domestic"))


def with_student_shares(load_totals: DataFrame) -> DataFrame:
    """Add `postgrad_prop` and `int_prop`. Each is null if its label column is null on all of the key's lines."""
    return load_totals.withColumns(
        {
            "postgrad_prop": when(col("n_course_level") > 0, postgrad_prop()),
            "int_prop": when(col("n_citizenship") > 0, int_prop()),
        }
    )


def with_field_mix(load_totals: DataFrame) -> DataFrame:
    """Add the dominant field and diversity metrics. A tie for the top field produces one row per tied field."""
    return (
        with_composition_metrics(load_totals, FIELDS)
        .withColumnsRenamed(FIELD_MIX_NAMES)
        .drop(*FIELDS)
    )


def compute_student_share(lines: DataFrame, share_column: str) -> DataFrame:
    """Compute `postgrad_prop` or `int_prop` per provider-year, dropping null results."""
    shares = with_student_shares(aggregate_load_by_provider_year(lines, by_field=False))
    return shares.select("code_year", share_column).filter(
        col(share_column).isNotNull()
    )


def compute_field_mix(lines: DataFrame) -> DataFrame:
    """Return one row per provider-year and dominant field, omitting those with no positive load in any field."""
    mix = with_field_mix(
        aggregate_load_by_provider_year(lines.filter(has_listed_field()))
    )
    return mix.filter(col("primary_bfoe").isNotNull()).select(
        "code_year", *FIELD_MIX_NAMES.values()
    )


def pivot_load_by_field(lines: DataFrame) -> DataFrame:
    """Pivot load to one column per field for each provider-year with a field label. Fields with no load are 0."""
    return aggregate_load_by_provider_year(
        lines.filter(col("primary_bfoe").isNotNull())
    ).select("code_year", *FIELDS)


def field_share_grid(lines: DataFrame) -> DataFrame:
    """Return `pivot_load_by_field` in long format, with each field's share and the provider-year total and maximum."""
    wide = pivot_load_by_field(lines).withColumns(
        {"eftsl_sum": row_total(FIELDS), "bfoe_max": greatest(*FIELDS)}
    )
    share = try_divide(nullif("eftsl", lit(0.0)), col("eftsl_sum"))
    return wide.unpivot(
        ["code_year", "eftsl_sum", "bfoe_max"], FIELDS, "bfoe", "eftsl"
    ).select(
        "code_year", "bfoe", "eftsl", "eftsl_sum", "bfoe_max", share.alias("eftsl_prop")
    )
