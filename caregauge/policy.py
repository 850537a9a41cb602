"""Site-specific configuration: which visits are audited and how clinics are reported."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass


@dataclass(frozen=True)
class SpecialtyRule:
    """Assigns ``label`` to services whose group is ``service`` or whose subgroup contains ``subgroup_contains``."""

    label: str
    service: str | None = None
    subgroup_contains: str | None = None

    def __post_init__(self) -> None:
        if bool(self.service) == bool(self.subgroup_contains):
            raise ValueError(
                f"specialty rule {self.label!r} needs either service or subgroup_contains"
            )


@dataclass(frozen=True)
class CohortFilter:
    """Optional filters on the audited visits. An active filter also excludes visits where its column is null.

    Excluded visits still count toward a patient's history.
    """

    kept_care_levels: Sequence[str] = ()
    dropped_visit_prefixes: Sequence[str] = ()
    dropped_services: Sequence[str] = ()


@dataclass(frozen=True)
class Policy:
    """Site settings. String comparisons ignore case and trailing spaces.

    The IDs of the audited clinics and questionnaire items are reference data, read
    from the ``audited_clinics`` and ``observation_items`` tables.
    """

    visit_type: str = "Outpatient"
    cancelled_status: str = "CAN"
    # The document on which the questionnaire should be recorded.
    clinic_record: str = "Oncology Clinic Record"
    # The number of days a screen remains valid.
    lookback_days: int = 45
    # The clinic that is reported by specialty.
    multispecialty_clinic: str = "Multispecialty Clinic"
    # The service whose subgroups are not reported.
    service_without_subgroups: str = "Radiation Medicine"
    # The first matching rule determines a service's specialty.
    specialty_rules: tuple[SpecialtyRule, ...] = (
        SpecialtyRule("Medical Oncology", service="Medicine"),
        SpecialtyRule("Neurology Oncology", service="Neurology"),
        SpecialtyRule("Otolaryngology", subgroup_contains="Otolaryngology"),
        SpecialtyRule("General Surgery", service="Surgery"),
        SpecialtyRule("Pediatrics", service="Pediatrics"),
        SpecialtyRule("Transplant", subgroup_contains="Transplant"),
    )
    cohort_filter: CohortFilter = CohortFilter()

    def __post_init__(self) -> None:
        if self.lookback_days < 1:
            raise ValueError("lookback_days must be at least 1")

    @classmethod
    def from_json(cls, text: str) -> "Policy":
        """Parse a policy from a JSON object, using defaults for omitted fields."""
        settings = json.loads(text)
        if "specialty_rules" in settings:
            settings["specialty_rules"] = tuple(
                SpecialtyRule(**rule) for rule in settings["specialty_rules"]
            )
        filters = {
            name: tuple(values)
            for name, values in settings.pop("cohort_filter", {}).items()
        }
        return cls(**settings, cohort_filter=CohortFilter(**filters))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)
