"""Sets of selected checklist problems, encoded as bigint bitmasks.

A bitmask takes eight bytes in a shuffle, and unions use ``bit_or``, which aggregates map-side
and ignores duplicates. Bitmasks are decoded to labels or indicator columns only in the final step.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caregauge.functions.text import fold
from caregauge.questionnaire import (
    CHECKLISTS,
    PROBLEMS,
    Problem,
    get_checklist_problems,
)


def to_bitmask(problems: Iterable[Problem]) -> int:
    return sum(problem.bit for problem in problems)


def answer_bitmask(
    value_col: str = "value", items: Collection[str] = CHECKLISTS
) -> Column:
    """Return the bitmask of the problem identified by an answer's ``item`` and ``value_col``.

    The result is 0 for a null or unknown value, and null unless the item is a checklist in ``items``.
    """
    problems = [problem for problem in PROBLEMS if problem.item in items]
    if not problems:
        return F.expr("bigint(NULL)")
    label_bits = ", ".join(f"'{problem.label}', {problem.bit}L" for problem in problems)
    item_masks = ", ".join(
        f"'{item}', {to_bitmask(get_checklist_problems(item))}L"
        for item in CHECKLISTS
        if item in items
    )
    answer_bit = F.coalesce(
        F.try_element_at(F.expr(f"map({label_bits})"), fold(value_col)), F.lit(0)
    )
    return F.expr(f"map({item_masks})[item]").bitwiseAND(answer_bit)


def bitmask_to_indicators_sql(item: str, bitmask: str) -> dict[str, str]:
    """Build SQL for a checklist's total and 0/1 indicators, keyed by column name; all are null for a null bitmask."""
    total_mask = to_bitmask(
        problem for problem in get_checklist_problems(item) if problem.in_total
    )
    indicators = {
        problem.column: f"int(getbit({bitmask}, {problem.position}))"
        for problem in get_checklist_problems(item)
    }
    return {f"{item}_total": f"bit_count({bitmask} & {total_mask}L)", **indicators}


def indicators_to_bitmask_sql(item: str) -> str:
    """Build SQL that encodes a checklist's 0/1 indicator columns as a bitmask."""
    return " + ".join(
        f"{problem.column} * {problem.bit}L" for problem in get_checklist_problems(item)
    )


def map_problems(template: str) -> Column:
    """Build an array by evaluating the SQL ``template`` for each problem.

    The ``{ticked}`` placeholder is replaced with the problem's bit (0 or 1) in the ``problems`` column.
    """
    elements = (
        template.format(ticked=f"getbit(problems, {problem.position})")
        for problem in PROBLEMS
    )
    return F.expr(f"array({', '.join(elements)})")


def bitmask_positions(bitmask: str) -> Column:
    """Return the positions of the set bits in a problem bitmask as an ascending array."""
    return F.expr(
        f"filter(sequence(0, {len(PROBLEMS) - 1}), position -> getbit({bitmask}, position) = 1)"
    )


def problem_field(field: str, position: Column | str) -> Column:
    """Look up the ``label``, ``item`` or ``category`` of the problem at a bit position."""
    values = ", ".join(f"'{getattr(problem, field)}'" for problem in PROBLEMS)
    return F.get(F.expr(f"array({values})"), position)
