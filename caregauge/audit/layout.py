"""The three report layouts, which differ in how they represent checklist problems.

* *Internal*: each checklist is one bitmask while the report is computed.
* *Published*: 71 columns with display headings, 44 of which are problem totals and indicators.
* *Compact*: these 44 values are stored as a comma-separated string in ``problem_values``.
"""

from pyspark.sql import DataFrame

from caregauge.functions.problem_sets import bitmask_to_indicators_sql
from caregauge.questionnaire import BANDS, CHECKLISTS, get_checklist_problems
from caregauge.sources.schemas import to_ddl

# Heading and type of the published columns before and after the problem columns. Downstream consumers
# depend on these exact headings, including the misspelled "Specailty".
_LEADING_COLUMNS = {
    "patient_name": ("Patient", "string"),
    "mrn": ("MedRecNum", "string"),
    "visit_number": ("VisitNumber", "string"),
    "admit_ts": ("DateofService", "timestamp_ntz"),
    "provider_name": ("ProviderDisplayName", "string"),
    "current_location": ("CurrentLocation", "string"),
    "first_screen_location": ("FirstScreenLocation", "string"),
    "service": ("Service", "string"),
    "service_subgroup": ("ServiceSubGroup", "string"),
    "specialty": ("Specailty", "string"),
    "type_code": ("TypeCode", "string"),
    "care_level_code": ("CareLevelCode", "string"),
    "score": ("StressLvl", "string"),
    "first_score": ("FirstScreen", "string"),
    "declined": ("StressRefused", "int"),
    "attested": ("ScreenedInLast45Days", "int"),
    "lookback_count": ("StressLvlCNT", "bigint"),
    "missed": ("ScreenMissed", "int"),
    "screened": ("ScreenedInLast45DaysCalc", "int"),
    "multiple_screens": ("MultipleScreens", "int"),
}
_TRAILING_COLUMNS = {
    "commented": ("DistressScreeningCommented", "int"),
    "comment_text": ("Distress Screening Comment", "string"),
    "comment_without_problem": ("DistressCommentW/OProblem", "int"),
    **{band.column(): (f"Stresslvl {band.name}", "int") for band in BANDS},
    "completed": ("StressScreenCompleted", "int"),
}


def _build_problem_headings(item: str) -> dict[str, str]:
    headings = {f"{item}_total": f"{item.title()} Problems"}
    for problem in get_checklist_problems(item):
        noun = "Problem" if problem.in_total else "Problems"
        headings[problem.column] = (
            f"{problem.category.title()} {noun} - {problem.label}"
        )
    return headings


_PROBLEM_COLUMNS = {
    name: (heading, "int")
    for item in CHECKLISTS
    for name, heading in _build_problem_headings(item).items()
}
_INDICATOR_EXPRS = {
    name: sql
    for item in CHECKLISTS
    for name, sql in bitmask_to_indicators_sql(item, item).items()
}
_PUBLISHED_COLUMNS = _LEADING_COLUMNS | _PROBLEM_COLUMNS | _TRAILING_COLUMNS

REPORT_COLUMNS = (*_LEADING_COLUMNS, *CHECKLISTS, *_TRAILING_COLUMNS)
COMPACT_COLUMNS = (*_LEADING_COLUMNS, "problem_values", *_TRAILING_COLUMNS)
EMPTY_PROBLEM_VALUES = "," * (len(_PROBLEM_COLUMNS) - 1)
REPORT_SCHEMA = to_ddl(
    {
        name: "bigint" if name in CHECKLISTS else _PUBLISHED_COLUMNS[name][1]
        for name in REPORT_COLUMNS
    }
)
HEADINGS = {name: heading for name, (heading, _) in _PUBLISHED_COLUMNS.items()}
PUBLISHED_SCHEMA = to_ddl(dict(_PUBLISHED_COLUMNS.values()))


def _problem_values_sql(value_exprs: list[str]) -> str:
    # Cast with transform() over an array; one cast per value makes the generated code too large for the JIT compiler.
    return f"array_join(transform(array({', '.join(value_exprs)}), cell -> string(cell)), ',', '') AS problem_values"


def published(report: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert the report to the 71-column published layout, preceded by ``passthrough_cols``."""
    return report.selectExpr(
        *passthrough_cols,
        *(
            f"{_INDICATOR_EXPRS.get(name, name)} AS `{HEADINGS[name]}`"
            for name in _PUBLISHED_COLUMNS
        ),
    )


def to_compact_report(report: DataFrame) -> DataFrame:
    """Replace the four checklist columns with ``problem_values``."""
    replacements = {CHECKLISTS[0]: _problem_values_sql(list(_INDICATOR_EXPRS.values()))}
    return report.selectExpr(
        *(
            replacements.get(name, name)
            for name in report.columns
            if name not in CHECKLISTS[1:]
        )
    )


def compact_from_published(report: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert a published report to the compact layout, preceded by ``passthrough_cols``."""
    leading, trailing = (
        [f"`{HEADINGS[name]}` AS {name}" for name in columns]
        for columns in (_LEADING_COLUMNS, _TRAILING_COLUMNS)
    )
    return report.selectExpr(
        *passthrough_cols,
        *leading,
        _problem_values_sql([f"`{HEADINGS[name]}`" for name in _PROBLEM_COLUMNS]),
        *trailing,
    )
