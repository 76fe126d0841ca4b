"""Schemas of the source extracts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


class SourceError(ValueError):
    """Raised when a source is invalid or unusable."""


@dataclass(frozen=True)
class SourceSchema:
    """Column names and types of a source. A missing optional column fails only the jobs that use it.

    `published_names` maps the publisher's headers to the declared column names, where they differ.
    `has_free_text` hints that CSV fields are likely to contain line breaks. It affects only read performance.
    """

    types: Mapping[str, str]
    optional: Sequence[str] = ()
    published_names: Mapping[str, str] = field(default_factory=dict)
    has_free_text: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def requiring_all(self, but: Sequence[str] = ()) -> "SourceSchema":
        return replace(self, optional=but)

    def spellings(self, aliases: Mapping[str, str] | None = None) -> dict[str, str]:
        """Map each recognized header to its declared column name, both lowercased."""
        column_mapping = {
            **{name: name for name in self.types},
            **self.published_names,
            **(aliases or {}),
        }
        return {header.lower(): name.lower() for header, name in column_mapping.items()}

    def positions(
        self,
        header: Sequence[str],
        origin: str,
        aliases: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Return each declared column's index in `header`, ignoring case. `aliases` maps headers to declared names."""
        column_mapping = self.spellings(aliases)
        names = [column_mapping.get(name.lower()) for name in header]
        if missing := [
            name
            for name in self.types
            if name not in names and name not in self.optional
        ]:
            raise SourceError(f"{origin} lacks required columns: {', '.join(missing)}")
        if duplicates := [name for name in self.types if names.count(name) > 1]:
            raise SourceError(
                f"{origin} has these columns more than once: {', '.join(duplicates)}"
            )
        return {name: names.index(name) for name in self.types if name in names}

    def conform(
        self, df: DataFrame, origin: str, aliases: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Select, order and cast a batch or streaming DataFrame's columns to this schema, replacing NaN with null."""
        header = df.columns
        columns = []
        for name, position in self.positions(header, origin, aliases).items():
            expr = f"CAST(`{header[position]}` AS {self.types[name]})"
            columns.append(
                f"nanvl({expr}, NULL) AS {name}"
                if self.types[name] == "double"
                else f"{expr} AS {name}"
            )
        return df.selectExpr(*columns)


def _schema(
    ddl: str,
    optional: Sequence[str] = (),
    published: Mapping[str, str] | None = None,
    has_free_text: bool = False,
) -> SourceSchema:
    return SourceSchema(
        dict(column.split() for column in ddl.split(",")),
        optional,
        published or {},
        has_free_text,
    )


_STAFF_RETURN_DDL = """
    code_year string, provider_code bigint, ref_year int, provider_name string,
    tab1_academic_fte double, tab2_academic_fte double, tab3_senior_fte double,
    tab3_senior_headcount_mod double, tab3_senior_headcount string"""

SCHEMAS = {
    "providers": _schema(
        """provider_code bigint, provider_name string, prv string, affiliation string, affil_status string,
        profit string, provider_type string, ownership string, subsector string""",
        published={"type": "provider_type", "TEQSA_type": "subsector"},
    ),
    "student_load": _schema(
        """line_id bigint, code_year string, provider_code bigint, ref_year int, course_id string,
        course_level string, citizenship string, primary_bfoe string, eftsl double, submitted_at timestamp_ntz""",
        optional=("line_id", "course_id", "submitted_at"),
        published={
            "Course_level": "course_level",
            "primary_BFOE": "primary_bfoe",
            "EFTSL": "eftsl",
        },
    ),
    "load_files": _schema(
        "file_id bigint, file_name string, submitted_at timestamp_ntz, csv_text string"
    ),
    "success_overall": _schema(
        "code_year string, provider_code bigint, ref_year int, provider_name string, success_rate double"
    ),
    "success_cohorts": _schema("code_year string, cohort string, success_rate double"),
    "attrition_cohorts": _schema(
        "code_year string, cohort string, attrition_rate double"
    ),
    "academic_staff": _schema(
        _STAFF_RETURN_DDL,
        published={
            name: name.lower()
            for name in ("tab1_academic_FTE", "tab2_academic_FTE", "tab3_senior_FTE")
        },
    ),
    "staff_revisions": _schema(
        f"revision_id bigint, {_STAFF_RETURN_DDL}, withdrawn boolean, submitted_at timestamp_ntz"
    ),
    "sector_averages": _schema(
        """subsector string, ref_year int,
        ssr_all_type_avg double, ssr_salaried_type_avg double, sessional_prop_type_avg double""",
        published={"TEQSA_type": "subsector"},
    ),
    "regulator_outcomes": _schema(
        """outcome_id bigint, provider_id string, outcome_date string, title string, outcome_text string,
        course_id string, outcome_type string, decision_type string""",
        optional=("outcome_id",),
        published={
            "ProviderID": "provider_id",
            "Date": "outcome_date",
            "Title": "title",
            "Text": "outcome_text",
            "CourseID": "course_id",
            "Type": "outcome_type",
            "DecisionType": "decision_type",
        },
        has_free_text=True,
    ),
    "provider_register": _schema(
        "provider_id string, provider_name string, category string",
        published={
            "ProviderID": "provider_id",
            "ProviderName": "provider_name",
            "Category": "category",
        },
    ),
}
