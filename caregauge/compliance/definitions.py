"""Reference SQL for cohort filter impact, which reruns ``visit_compliance`` on each filtered cohort."""

from caregauge.compliance.scorecards import REPORTED_VISIT_COLUMNS
from caregauge.definitions import definition

_FILTER_PREDICATES = {
    "care_level": "lower(rtrim(care_level_code, ' ')) = 'medicaloncology'",
    "visit_prefix": "lower(left(visit_number, 2)) NOT IN ('3-', 'r-')",
    "service_group": """lower(rtrim(service, ' '))
        NOT IN ('obstetrics/gynecology', 'medicine', 'pediatrics', 'breast care center', 'surgery')""",
}


def _filter_impact_sql(filter_name: str, predicate: str) -> str:
    filtered_sql = definition(
        "visit_compliance",
        visit_cohort=f"SELECT * FROM ({definition('visit_cohort')}) WHERE {predicate}",
    )
    return f"""SELECT
        '{filter_name}' AS filter_name, whole.current_location, count(*) AS visit_count,
        count(*) FILTER (whole.screened = 1) AS screened_visits, count(rerun.screened) AS kept_visits,
        count(*) FILTER (rerun.screened = 1) AS kept_screened, count(*) FILTER (rerun.completed = 1) AS kept_completed,
        count(*) FILTER (rerun.screened <> whole.screened) AS screened_changed,
        count(*) FILTER (rerun.completed <> whole.completed) AS completed_changed
    FROM ({definition("visit_compliance")}) whole
    LEFT JOIN ({filtered_sql}) rerun ON {
        " AND ".join(f"whole.{key} IS NOT DISTINCT FROM rerun.{key}" for key in REPORTED_VISIT_COLUMNS)
    }
    GROUP BY whole.current_location"""


FILTER_IMPACT_SQL = "\nUNION ALL\n".join(
    _filter_impact_sql(name, predicate)
    for name, predicate in _FILTER_PREDICATES.items()
)
