"""The distress screening questionnaire: its items, checklists and severity bands.

Everything that depends on the form is derived from the definitions here: indicator
columns, report headings, label inventories and model features.
"""

import re
from dataclasses import dataclass

# Item names as they appear in the observation_items table.
SCORE = "score"
PRACTICAL = "practical"
FAMILY = "family"
EMOTIONAL = "emotional"
PHYSICAL = "physical"
ATTESTED = "attested"
DECLINED = "declined"
COMMENT = "comment"

CHECKLISTS = (PRACTICAL, FAMILY, EMOTIONAL, PHYSICAL)
YES_NO_ITEMS = (ATTESTED, DECLINED)
NUMERIC_ITEMS = (SCORE, *YES_NO_ITEMS)
ITEMS = (SCORE, *CHECKLISTS, *YES_NO_ITEMS, COMMENT)

# These items are accepted from any document that matches the visit's chart and archive.
ITEMS_BY_CHART = (PHYSICAL, COMMENT)
# The others are accepted only from the clinic record, regardless of its chart.
ITEMS_BY_NAME = tuple(item for item in ITEMS if item not in ITEMS_BY_CHART)

# The problems a patient can select, in report order, keyed by (item, category). The spiritual
# concern appears on the emotional checklist but has its own category.
_LABELS = {
    (PRACTICAL, "practical"): (
        "child care",
        "housing",
        "insurance/financial",
        "transportation",
        "work/school",
        "treatment decisions",
    ),
    (FAMILY, "family"): (
        "dealing with children",
        "dealing with partner",
        "ability to have children",
        "family health issues",
    ),
    (EMOTIONAL, "emotional"): (
        "depression",
        "fears",
        "nervousness",
        "sadness",
        "worry",
        "loss of interest in usual activities",
    ),
    (EMOTIONAL, "spiritual"): ("spiritual/religious concerns",),
    (PHYSICAL, "physical"): (
        "appearance",
        "substance abuse",
        "constipation",
        "diarrhea",
        "weight loss/gain",
        "eating",
        "indigestion",
        "bathing/dressing",
        "getting around",
        "breathing",
        "changes in urination",
        "fatigue",
        "feeling swollen",
        "fevers",
        "memory/concentration",
        "mouth sores",
        "nausea",
        "nose dry/congestion",
        "pain",
        "sexual",
        "skin dry/itchy",
        "sleep",
        "tingling in hands/feet",
    ),
}


@dataclass(frozen=True)
class Problem:
    """A checklist option. A set of problems is encoded as a bigint bitmask, with bit ``position`` set for each."""

    position: int
    item: str
    category: str
    label: str

    @property
    def bit(self) -> int:
        return 1 << self.position

    @property
    def in_total(self) -> bool:
        """Whether the problem counts toward its checklist's total."""
        return self.category == self.item

    @property
    def column(self) -> str:
        """Name of the problem's indicator column."""
        if not self.in_total:
            return f"{self.category}_concerns"
        return f"{self.category}_{re.sub('[^a-z]+', '_', self.label)}"


PROBLEMS = tuple(
    Problem(position, item, category, label)
    for position, (item, category, label) in enumerate(
        (item, category, label)
        for (item, category), labels in _LABELS.items()
        for label in labels
    )
)


def get_checklist_problems(item: str) -> tuple[Problem, ...]:
    """Return the problems listed under a checklist item, in report order."""
    return tuple(problem for problem in PROBLEMS if problem.item == item)


@dataclass(frozen=True)
class ScoreBand:
    """An inclusive range of stress scores."""

    low: int
    high: int

    @property
    def name(self) -> str:
        return f"{self.low}-{self.high}"

    def column(self, prefix: str = "band") -> str:
        return f"{prefix}_{self.low}_{self.high}"


MILD, MODERATE, SEVERE = BANDS = (ScoreBand(0, 4), ScoreBand(5, 8), ScoreBand(9, 10))
SCALE = ScoreBand(MILD.low, SEVERE.high)
