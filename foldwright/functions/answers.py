"""Extract the final integer answer from a worked solution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef, evaluate_once, column
from foldwright.functions.text import matches

ANSWER_RANGE = (0, 99_999)
# Answer patterns in priority order. Word boundaries use lookarounds because Java's \b is not ASCII-only.
ANSWER_REGEX_PATTERNS = (
    r"(?:answer|solution|result)(?:\s+is)?(?:\s*:)?\s*(\d+)",
    r"(?:equals?|=)\s*(\d+)",
    r"(?:therefore|thus|hence),?\s*(?:the answer is)?\s*(\d+)",
    r"(?<!\w)(\d+)\s*is the (?:answer|solution)",
    r"final answer:\s*(\d+)",
    r"\\boxed\{(\d+)\}",
    r"\$(\d+)\$",
)
_STANDALONE_NUMBER_PATTERN = r"(?<!\w)\d++(?!\w)"


def extract_answer(
    solution: ColumnRef,
    patterns: Sequence[str] = ANSWER_REGEX_PATTERNS,
    bounds: tuple[int, int] = ANSWER_RANGE,
) -> Column:
    """Extract the answer using the first pattern whose first match is within ``bounds``.

    Falls back to the last standalone number within ``bounds``, or null if there is none.
    """

    def parse_in_bounds(digits: Column) -> Column:
        return evaluate_once(
            digits.try_cast("int"),
            lambda number: F.when(number.between(*bounds), number),
        )

    def find_answer(lowered_text: Column) -> Column:
        candidates = [
            parse_in_bounds(F.regexp_extract(lowered_text, pattern, 1))
            for pattern in patterns
        ]
        numbers = F.array_compact(
            F.transform(
                matches(lowered_text, _STANDALONE_NUMBER_PATTERN), parse_in_bounds
            )
        )
        return F.coalesce(*candidates, F.try_element_at(numbers, F.lit(-1)))

    return evaluate_once(F.lower(column(solution)), find_answer)
