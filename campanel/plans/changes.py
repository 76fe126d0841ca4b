"""Column-level diff between two versions of a table without a unique key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnull, lit, posexplode, when
from pyspark.sql.types import NumericType

from campanel.sources.schemas import SourceError

# Tolerance for numeric equality: relative to the larger magnitude, or absolute if both magnitudes are below 1.
_TOLERANCE = 1e-9


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key (including null) and column whose value was 'filled', 'emptied' or 'changed'.

    Rows are first aggregated by key: numeric columns to their mean, others to their sorted, comma-separated distinct
    values. Each key's row count is also compared, as 'n_rows'; it is 0 if the key is missing from a version.
    """
    if schema_diff := sorted(set(old_df.dtypes) ^ set(new_df.dtypes)):
        raise SourceError(f"the two versions differ in their columns: {schema_diff}")
    numeric_columns = [
        field.name
        for field in old_df.drop(key).schema
        if isinstance(field.dataType, NumericType)
    ]
    text_columns = old_df.drop(key, *numeric_columns).columns

    def aggregate_by_key(df: DataFrame, version: str) -> DataFrame:
        text_agg_template = "if(count(`{0}`) > 0, array_join(sort_array(collect_set(string(`{0}`))), ','), NULL)"
        agg_exprs = [
            ("double(count(*))", "string(NULL)"),
            *(
                (f"double(avg(`{column}`))", "string(NULL)")
                for column in numeric_columns
            ),
            *(
                ("double(NULL)", text_agg_template.format(column))
                for column in text_columns
            ),
        ]
        structs = ", ".join(
            f"named_struct('number', {number}, 'text', {text})"
            for number, text in agg_exprs
        )
        return df.groupBy(col(key).alias(f"{version}_key")).agg(
            expr(f"array({structs})").alias(version)
        )

    def is_null(version: str) -> Column:
        return isnull(f"{version}_number") & isnull(f"{version}_text")

    default_sql = "if(place = 0, 0d, NULL)"
    before = col("old_number")
    after = col("new_number")
    is_close = (
        F.abs(before - after) / greatest(lit(1.0), F.abs(before), F.abs(after))
        <= _TOLERANCE
    )
    is_equal = (before.eqNullSafe(after) | is_close.eqNullSafe(True)) & col(
        "old_text"
    ).eqNullSafe(col("new_text"))
    change_type = (
        when(is_null("old"), "filled")
        .when(is_null("new"), "emptied")
        .otherwise("changed")
    )
    return (
        aggregate_by_key(old_df, "old")
        .join(
            aggregate_by_key(new_df, "new"),
            col("old_key").eqNullSafe(col("new_key")),
            "full",
        )
        .filter("NOT old <=> new")
        .select(
            "*",
            posexplode(lit(["n_rows", *numeric_columns, *text_columns])).alias(
                "place", "column_name"
            ),
        )
        .selectExpr(
            f"coalesce(old_key, new_key) AS `{key}`",
            "column_name",
            *(
                f"coalesce({version}[place].number, {default_sql}) AS {version}_number"
                for version in ("old", "new")
            ),
            *(f"{version}[place].text AS {version}_text" for version in ("old", "new")),
        )
        .filter(~is_equal)
        .select(
            key,
            "column_name",
            change_type.alias("change_type"),
            before,
            after,
            "old_text",
            "new_text",
        )
    )
