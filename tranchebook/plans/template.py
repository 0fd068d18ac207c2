"""Format report sections using a template's column labels."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.config import ReportProfile
from tranchebook.functions.numbers import TOTAL_TYPE
from tranchebook.plans.sections import find_section, build_report_sections
from tranchebook.sources.schemas import NUMBER, TEXT

# Default labels that differ from the title-cased column name.
_LABELS = {
    "settle_dates": "Settle Date",
    "nrsro_rating": "NRSRO Rating",
    "nrsro": "NRSRO",
    "wal": "WAL",
    "implied_dm": "Implied DM",
    "non_call_date": "Non-Call Date",
}

_CELL_TYPES = {"text_value": TEXT, "number_value": NUMBER, "amount_value": TOTAL_TYPE}


def label_to_column_name(label: str) -> str:
    """Convert a label to snake case: ``Non-Call Date`` becomes ``non_call_date``."""
    return re.sub(r"\W+", "_", label.strip()).lower()


class Template:
    """The labelled output columns of one section.

    Each label maps to the section's column of the same name. Unmatched labels produce null columns,
    and unlabelled columns are dropped. Without ``labels``, all of the section's columns are shown.
    Raises ``ValueError`` if the section is unknown, or if the template omits the section's measures
    or the CUSIP that they belong to.
    """

    def __init__(
        self, profile: ReportProfile, section: str, labels: Sequence[str] | None = None
    ):
        self.section = find_section(profile, section)
        layout = self.section.layout
        default_labels = _LABELS | {"manager": profile.manager_heading}
        if labels is None:
            labels = [
                default_labels.get(name, name.replace("_", " ").title())
                for name in layout.columns
            ]
        self.labels = list(labels)
        self.names = [label_to_column_name(label) for label in labels]
        if not self.names or len({"line_no", *self.names}) <= len(self.names):
            raise ValueError(
                f"A template needs distinct labels other than Line No, not {labels}"
            )

        aliases = {
            label_to_column_name(label): name for name, label in default_labels.items()
        }
        self._sources = [aliases.get(name, name) for name in self.names]
        required = ["cusip", *layout.measures] if layout.measures else []
        if missing := [name for name in required if name not in self._sources]:
            raise ValueError(
                f"The template of {section} has no column for {', '.join(missing)}"
            )

    def lay_out(self, lines: DataFrame) -> DataFrame:
        """Select ``line_no`` and the template's columns from the section's numbered ``lines``."""
        null_string = F.lit(None).cast("string")
        output_cols = [
            (F.col(source) if source in lines.columns else null_string).alias(name)
            for source, name in zip(self._sources, self.names)
        ]
        return lines.select("line_no", *output_cols)

    def labelled(self, lines: DataFrame) -> DataFrame:
        """Apply display labels to the output of :meth:`lay_out`, preserving row order."""
        return lines.select(self.names).toDF(*self.labels)

    def cells(self, report: DataFrame) -> Column:
        """Build an array with one struct per label, storing each value in the field for its type."""

        def get_typed_value(source: str, data_type) -> Column:
            in_layout = source in self.section.layout.columns
            matches_type = in_layout and report.schema[source].dataType == data_type
            return F.col(source) if matches_type else F.lit(None).cast(data_type)

        return F.array(
            *[
                F.struct(
                    F.lit(column_no).alias("column_no"),
                    F.lit(label).alias("label"),
                    *[
                        get_typed_value(source, data_type).alias(name)
                        for name, data_type in _CELL_TYPES.items()
                    ],
                )
                for column_no, (label, source) in enumerate(
                    zip(self.labels, self._sources), start=1
                )
            ]
        )


def build_report_templates(
    profile: ReportProfile, labels: Mapping[str, Sequence[str]] | None = None
) -> list[Template]:
    """Build a template for each section from ``labels``, defaulting to all columns.

    ``labels`` is keyed by section name. Raises ``ValueError`` if it omits any of the twelve sections.
    """
    defaults = dict.fromkeys(section.name for section in build_report_sections(profile))
    if labels is not None and (
        missing := [name for name in defaults if name not in labels]
    ):
        raise ValueError(f"The template lacks the sections {', '.join(missing)}")
    return [
        Template(profile, name, section_labels)
        for name, section_labels in (defaults | dict(labels or {})).items()
    ]


def unpivot_report_cells(report: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Unpivot a stacked report to one row per line and label in its section's template."""
    section_no = F.col("section_no")
    cells = [
        F.when(section_no == template.section.number, template.cells(report))
        for template in templates
    ]
    return report.select(section_no, "line_no", F.inline(F.coalesce(*cells)))
