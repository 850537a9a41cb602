"""Hand-computed tests for source drift monitoring and acute care rates."""

from datetime import date

import pytest

from caregauge.history.queries import acute_care_by_distress
from caregauge.quality.queries import source_drift_monitor
from tests.records import Records
from tests.support import assert_same_rows, collect_rows


def test_drift_monitor_flags_renamed_visit_type_but_not_distance_at_threshold(
    spark, tmp_path
):
    records = Records()
    codes_by_month = {
        "01": ["Outpatient"] * 8 + [None] * 2,
        "02": ["OUTPATIENT "] * 7 + [None] * 3,
        "03": ["Ambulatory"] * 7 + [None] * 3,
        "06": ["Ambulatory"],
    }
    for month, codes in codes_by_month.items():
        for code in codes:
            records.visit(1, f"2015-{month}-15", type_code=code)
    records.rows["visits"] += records.rows["visits"][:3]
    folder = records.write(tmp_path / "site")
    drift_df = source_drift_monitor(
        spark, folder, baseline_months=1, output=str(tmp_path)
    )
    february, march, april, june = (date(2015, month, 1) for month in (2, 3, 4, 6))
    assert sorted(
        row[2:] for row in collect_rows(drift_df.filter("column_name = 'type_code'"))
    ) == [
        (february, 10, 10, 0, 0, 0.1, 0),
        (march, 10, 10, 1, 1, 0.7, 1),
        (april, 0, 10, 0, 2, None, 1),
        (june, 1, 0, 1, 0, None, 1),
    ]
    warnings_df = spark.read.parquet(f"{tmp_path}/drift_warnings").filter(
        "month(source_month) < 4"
    )
    assert_same_rows(
        collect_rows(
            warnings_df.select(
                "column_name", "value", "change", "month_share", "baseline_share"
            )
        ),
        [
            ("type_code", "ambulatory", "new", 0.7, 0.0),
            ("type_code", "outpatient", "lost", 0.0, 0.7),
            ("type_code", None, "kept", 0.3, 0.3),
        ],
    )
    with pytest.raises(ValueError, match="at least one month"):
        source_drift_monitor(spark, folder, baseline_months=0)


def test_follow_up_days_are_attributed_to_latest_visit_and_unexpired_score(
    spark, tmp_path
):
    records = Records()
    records.document(records.visit(1, "2015-01-01 09:00"), score="9")
    records.visit(1, "2015-01-31 09:00", location_id=2)
    for day in ("01-01", "01-31", "01-31", "02-15", "02-16", "03-18"):
        records.visit(1, f"2015-{day} 23:00", type_code="EMERGENCY ", location_id=8)
    records.visit(1, "2015-01-10 09:00", type_code="Inpatient", visit_status="can")
    records.document(records.visit(2, "2015-04-01 09:00"), score="2")
    records.visit(2, "2015-04-11 09:00", type_code="Inpatient")
    assert_same_rows(
        collect_rows(acute_care_by_distress(spark, records.write(tmp_path))),
        [
            (1, "0-4", 1, 10, 1, 100.0, 1.0),
            (1, "9-10", 1, 30, 1, 1000 / 30, 1 / 3),
            (2, "9-10", 1, 15, 1, 1000 / 15, None),
            (2, "unscored", 1, 30, 1, 1000 / 30, None),
        ],
    )
