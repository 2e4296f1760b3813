"""Grading scales and their mappings from marks to a normalized score from 0 to 100."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.logic import first_match
from cohortflow.functions.numeric import from_hundredths
from cohortflow.functions.text import normalize_code, is_any
from cohortflow.operators.columns import evaluate_once

GRADE = "Grade"
ATTRIBUTE = "Attribute"


@dataclass(frozen=True)
class Scale:
    result_types: tuple[str, ...]
    scores: Mapping[str, float]
    category: str = GRADE


def _build_score_map(marks: str, *scores: float) -> dict[str, float]:
    return dict(zip(marks.split(), scores, strict=True))


# The school's scales, from the lowest mark to the highest. The scores are agreed values, not all evenly spaced.
SCALES = (
    Scale(
        ("$Attribute",),
        _build_score_map(
            "Unsatisfactory Inconsistent Meets Excels Exceeds", 0, 33.3, 66.6, 100, 100
        ),
        category=ATTRIBUTE,
    ),
    Scale(
        ("$IBD", "$MYPCalc", "$MYPGrade"),
        _build_score_map("1 2 3 4 5 6 7", 0, 16.6, 33.3, 49.9, 66.5, 83.1, 100),
    ),
    Scale(
        ("$MYPCriteria",),
        {str(level): 12.5 * level for level in range(9)},
        category="MypCriteria",
    ),
    Scale(
        ("$SACEGrade",),
        _build_score_map(
            "E- E E+ D- D D+ C- C C+ B- B B+ A- A A+",
            0,
            7.1,
            14.3,
            21.4,
            28.6,
            35.7,
            42.9,
            50,
            57.1,
            64.3,
            71.4,
            78.6,
            85.7,
            92.9,
            100,
        ),
    ),
    Scale(
        ("0-7",),
        _build_score_map("0 1 2 3 4 5 6 7", 0, 14.3, 28.6, 42.9, 57.1, 71.4, 85.7, 100),
    ),
    Scale(("OHCCDNYE",), _build_score_map("NYE D C HC O", 0, 25, 50, 75, 100)),
)
CATEGORIES = sorted({scale.category for scale in SCALES})


def normalize_scale(marks: DataFrame, scales: Sequence[Scale] = SCALES) -> DataFrame:
    """Add `category`, `score` and `score_hundredths` to each mark. Unknown marks get a null score.

    The manually entered `result_type` and `result` are also normalized into `scale` and `mark`.
    """
    score_lookup = {
        result_type.lower(): {
            mark.lower(): round(score * 100) for mark, score in scale.scores.items()
        }
        for scale in scales
        for result_type in scale.result_types
    }
    # The optimizer constant-folds this into a map literal, so the lookup needs no join.
    score_map = F.from_json(
        F.lit(json.dumps(score_lookup)), "map<string, map<string, int>>"
    )
    category_rules = [
        (is_any("scale", *scale.result_types), scale.category)
        for scale in scales
        if scale.category != GRADE
    ]
    return (
        evaluate_once(
            marks, scale=normalize_code("result_type"), mark=normalize_code("result")
        )
        .withColumn(
            "score_hundredths",
            F.try_element_at(F.try_element_at(score_map, "scale"), "mark"),
        )
        .withColumns(
            {
                "category": first_match(category_rules, GRADE),
                "score": from_hundredths("score_hundredths"),
            }
        )
    )
