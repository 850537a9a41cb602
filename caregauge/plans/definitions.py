"""Plain SQL definitions for the pipelines that rerun the audit over other periods or documents."""

from datetime import date

from caregauge.definitions import definition
from caregauge.period import DEFAULT_PERIOD, Period, months
from caregauge.plans.stages import STAGES


def _archived_report_sql(date_col: str, report_date: date, period: Period) -> str:
    bounds_sql = f"SELECT TIMESTAMP '{period.start}' AS opens, TIMESTAMP '{period.end}' + INTERVAL 1 DAY AS closes"
    return f"SELECT DATE '{report_date}' AS {date_col}, * FROM ({definition('audit_report', audit_period=bounds_sql)})"


MONTHLY_REPORTS = "\nUNION ALL\n".join(
    _archived_report_sql("report_month", month.start, month)
    for month in months(DEFAULT_PERIOD.start, DEFAULT_PERIOD.end)
)

LAST_WEEKS_REPORT = _archived_report_sql(
    "run_date", date(2015, 10, 1), Period(date(2015, 9, 24), date(2015, 9, 30))
)

STAGE_SIZES = definition(
    "stage_sizes",
    stage_sizes="\nUNION ALL\n".join(
        f"SELECT '{stage}' AS stage, count(*) AS row_count, count(DISTINCT mrn) AS patients FROM {stage}"
        for stage in STAGES
    ),
)

ON_TIME_DOCUMENTS = """
SELECT *
FROM main.clinical_documents d
WHERE NOT EXISTS (FROM visits v WHERE v.visit_id = d.visit_id AND d.created_ts > v.admit_ts + INTERVAL 72 HOUR)
"""

REVISED_REPORT = f"""
WITH earlier AS ({definition("audit_report", clinical_documents=ON_TIME_DOCUMENTS)}),
later AS ({definition("audit_report")})
SELECT later.*, (NOT EXISTS (FROM earlier WHERE earlier IS NOT DISTINCT FROM later))::INTEGER AS revised
FROM later
"""
