"""Select the visits to audit and assign the clinic and specialty they are reported under."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregauge.functions.text import fold, text_contains, text_equals
from caregauge.period import Period
from caregauge.policy import CohortFilter, Policy
from caregauge.sources.tables import Site

ELIGIBILITY_TABLES = ("visits", "audited_clinics")
SERVICE_TABLES = ("services", "service_groups", "service_subgroups")
COHORT_TABLES = (*ELIGIBILITY_TABLES, "locations", "location_labels", *SERVICE_TABLES)
# A visit's normalized archive type. 99 maps to 0 on visits, but not on documents.
VISIT_ARCHIVE = "if(arc_type = 99, 0, arc_type)"


def filter_eligible_visits(site: Site, visits: DataFrame | None = None) -> DataFrame:
    """Return the outpatient visits at audited clinics whose status is neither null nor cancelled.

    ``visits`` may be a streaming DataFrame and defaults to the site's table. Duplicate rows are preserved.
    """
    if visits is None:
        outpatient_visits = site.matching("visits", "type_code", site.policy.visit_type)
    else:
        outpatient_visits = visits.filter(
            text_equals("type_code", site.policy.visit_type)
        )
    is_cancelled = text_equals("visit_status", site.policy.cancelled_status)
    return outpatient_visits.filter(~is_cancelled).join(
        site.lookup("audited_clinics"), "location_id", "left_semi"
    )


def clinic_label(clinic_col: str, specialty_col: str, policy: Policy) -> Column:
    """Return a clinic's name for reports, appending the specialty for the multispecialty clinic."""
    is_multispecialty = text_equals(clinic_col, policy.multispecialty_clinic)
    return F.when(is_multispecialty, F.concat(clinic_col, specialty_col)).otherwise(
        F.col(clinic_col)
    )


def _first_matching_index(conditions: Mapping[int, Column]) -> Column:
    """Return the index of the first true condition, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, index) for index, condition in conditions.items()),
        F.expr("int(NULL)"),
    )


def _normalize_service_codes(services: DataFrame) -> DataFrame:
    return services.withColumns(
        {name: fold(name) for name in ("group_code", "subgroup_code")}
    )


def _add_service_details(df: DataFrame, site: Site) -> DataFrame:
    """Add service, service_subgroup and specialty to rows with codes from ``_normalize_service_codes``.

    The specialty is the first matching rule's label prefixed with a dash, or empty if no rule matches. All
    text comparisons run on the lookup tables, so the only per-visit cost is the lookup joins.
    """
    rules = dict(enumerate(site.policy.specialty_rules))
    service_conditions = {
        index: text_equals("description", rule.service)
        for index, rule in rules.items()
        if rule.service
    }
    subgroup_conditions = {
        index: text_contains("description", rule.subgroup_contains)
        for index, rule in rules.items()
        if rule.subgroup_contains
    }
    no_subgroups = text_equals("description", site.policy.service_without_subgroups)
    groups = site.lookup("service_groups").select(
        fold("code"),
        "description",
        _first_matching_index(service_conditions),
        no_subgroups,
    )
    subgroups = site.lookup("service_subgroups").select(
        fold("code"), "description", _first_matching_index(subgroup_conditions)
    )
    # Use a join condition rather than a filter, so that a service without subgroups keeps its rows.
    subgroup_join_condition = F.expr(
        "subgroup_code = listed_subgroup AND NOT no_subgroups"
    )
    suffixes = F.lit([*(f" - {rule.label}" for rule in rules.values()), ""])
    return (
        df.join(
            groups.toDF("group_code", "service", "service_rule", "no_subgroups"),
            "group_code",
            "left",
        )
        .join(
            subgroups.toDF("listed_subgroup", "service_subgroup", "subgroup_rule"),
            subgroup_join_condition,
            "left",
        )
        .withColumn(
            "specialty",
            F.get(
                suffixes, F.expr(f"least(service_rule, subgroup_rule, {len(rules)})")
            ),
        )
    )


def get_service_specialties(site: Site) -> DataFrame:
    """Return each service with its group, subgroup and specialty. Duplicate lookup rows cause join fan-out."""
    site.open(*SERVICE_TABLES)
    enriched_services = _add_service_details(
        _normalize_service_codes(site["services"]), site
    )
    return enriched_services.select(
        "service_id", "service", "service_subgroup", "specialty"
    )


def _assign_periods(visits: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return each visit once per period that contains it, with that period's start date as ``period``."""
    if len({period.start for period in periods}) < len(periods):
        raise ValueError(
            "periods that are audited together must start on different days"
        )
    predicates = [period.holds("admit_ts") for period in periods]
    start_dates = [F.lit(period.start).cast("date") for period in periods]
    period_visits = visits.filter(" OR ".join(predicates))
    if len(periods) == 1:
        return period_visits.withColumn("period", start_dates[0])
    candidates = F.array(
        *(
            F.when(F.expr(predicate), start_date)
            for predicate, start_date in zip(predicates, start_dates)
        )
    )
    return period_visits.withColumn("period", F.explode(candidates)).filter(
        "period IS NOT NULL"
    )


def is_within_limits(cohort_filter: CohortFilter) -> Column:
    """Build a predicate that is true for rows that pass the cohort filter."""
    predicate = F.lit(True)
    if cohort_filter.kept_care_levels:
        predicate &= reduce(
            or_,
            (
                text_equals("care_level_code", level)
                for level in cohort_filter.kept_care_levels
            ),
        )
    for prefix in cohort_filter.dropped_visit_prefixes:
        predicate &= ~fold("visit_number").startswith(prefix.lower())
    for service in cohort_filter.dropped_services:
        predicate &= ~text_equals("service", service)
    return predicate


def visit_cohort(site: Site, *periods: Period) -> DataFrame:
    """Return each period's eligible visits with their clinic and service names; ``period`` is its start date.

    All downstream steps also group and join by ``period``, so multiple periods are audited independently
    in one pass. Visits without a location, label or service row are dropped, and duplicate rows in
    any table cause join fan-out. The visits are not shuffled.
    """
    site.open(*COHORT_TABLES)
    visits = (
        _assign_periods(filter_eligible_visits(site.within(*periods)), periods)
        .join(site.lookup("locations"), "location_id")
        .join(site.lookup("location_labels"), "location_id")
        .join(_normalize_service_codes(site.lookup("services")), "service_id")
    )
    visits = _add_service_details(visits, site).filter(
        is_within_limits(site.policy.cohort_filter)
    )
    return visits.selectExpr(
        "mrn",
        "visit_number",
        "to_date(admit_ts) AS admit_date",
        "patient_name",
        "display_name AS clinic",
        "name AS location_name",
        "type_code",
        "admit_ts",
        "provider_name",
        "service",
        "service_subgroup",
        "specialty",
        "visit_id",
        "chart_id",
        "patient_id",
        "care_level_code",
        f"{VISIT_ARCHIVE} AS arc_type",
        "period",
    )


def prefilter_site_by_periods(site: Site, *periods: Period) -> Site:
    """Prune the site to the date range that ``get_lookback_visits`` needs, as far as its storage layout allows."""
    return site.within(*periods, days_before=site.policy.lookback_days, days_after=1)


def get_lookback_visits(site: Site, *periods: Period) -> DataFrame:
    """Return the eligible visits that can fall in the lookback window of any visit in ``periods``.

    The range includes one extra day to cover the window of a visit at midnight on a period's end boundary.
    """
    predicates = (
        period.holds("admit_ts", site.policy.lookback_days, days_after=1)
        for period in periods
    )
    return filter_eligible_visits(site).filter(" OR ".join(predicates))
