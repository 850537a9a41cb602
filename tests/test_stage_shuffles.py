"""Test the number of shuffles when the audit runs stage by stage."""

from caregauge.plans.definitions import STAGE_SIZES
from caregauge.plans.queries import audit_stage_tables
from tests.support import assert_matches_sql, get_shuffle_columns


def test_item_stages_share_single_cohort_join(spark, untidy, written_plans):
    assert_matches_sql(audit_stage_tables(spark, untidy), STAGE_SIZES, untidy)
    upstream_plans = [
        plan
        for path, plan in written_plans.items()
        if not path.endswith("/audit_report")
    ]
    shuffle_columns = [
        columns for plan in upstream_plans for columns in get_shuffle_columns(plan)
    ]
    assert (
        sum({"visit_id", "patient_name"} <= columns for columns in shuffle_columns) == 1
    )
