"""Personal data (PII) detection with boosted trees. Documents are processed with Spark built-in functions only.

High-recall regexes generate overlapping candidate spans. Those that pass strict format validation are marked as
certain. The rest are scored by boosted trees on format and context features, then compared with a per-kind threshold
calibrated on held-out annotations. This separates card numbers from order numbers, and IPs from software versions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.boosting import (
    Cells,
    ObliviousTree,
    fit_calibration,
    fit_trees,
    sigmoid,
)
from tripflow.llm.corpus import in_fold, select_texts
from tripflow.llm.spans import Pattern, find_spans, max_preceding_span_end

CONTEXT_CHARS = 32
_MIN_CANDIDATE_CHARS = 7
_DIGITS = "regexp_replace(value, '[^0-9]', '')"


def luhn_sum(digits: str) -> str:
    """Return SQL for the Luhn sum of a digit string. The sum is a multiple of ten for a valid card number."""
    weight_lambda = "(digit, place) -> IF(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) div 5)"
    terms = (
        f"transform(regexp_extract_all(reverse({digits}), '[0-9]', 0), {weight_lambda})"
    )
    return f"aggregate({terms}, 0L, (total, term) -> total + term)"


_PASSES_LUHN = (
    f"IF(length({_DIGITS}) BETWEEN 13 AND 19, {luhn_sum(_DIGITS)} % 10 = 0, false)"
)
_HAS_VALID_OCTETS = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({](?i:at)[\])}] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({](?i:dot)[\])}] ?| (?i:dot) )"
_COUNTRY_CODE = r"(?:\+\d{1,3}[ .-]?)"
_AREA_CODE = r"(?:\(\d{2,4}\) ?|\d{2,4}[ ./-]?)"

PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
    ),
    Pattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", certain=_HAS_VALID_OCTETS
    ),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        certain=f"length({_DIGITS}) >= 14 AND {_PASSES_LUHN}",
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        certain=f"length({_DIGITS}) BETWEEN 10 AND 15",
    ),
    # Obfuscated email addresses, IPv6, and numbers that lack a country code or are adjacent to other numbers.
    Pattern(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:(?:{_DOT}|\.)[A-Za-z][A-Za-z0-9-]++)++",
    ),
    Pattern("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?!\w)"),
    Pattern(
        "card",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}+|[0-9]{3}(?:[ .-][0-9]{4,6}+){2,3})(?![0-9])",
    ),
    Pattern(
        "phone",
        rf"(?=[+(0-9])(?<![0-9+(]){_COUNTRY_CODE}?{_AREA_CODE}\d{{3,4}}[ .-]?\d{{4}}(?!\d)",
    ),
    Pattern("ssn", r"[0-9](?<![0-9]{2})[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"),
)
KINDS = tuple(dict.fromkeys(pattern.kind for pattern in PATTERNS))

# Every candidate contains a match for this regex, so texts without one can skip the full patterns.
_CANDIDATE_PREFILTER = r"[0-9@:\[({]|\.[A-Za-z]| (?i:dot) "

# Context keywords that indicate each kind of personal data, and negative keywords that indicate other numbers or names.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel|kontakt",
    "ip": "ip|ipv6|host|address|client|server|login|adresse",
    "card": "card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
}
NEGATIVE_KEYWORDS = (
    "order|invoice|serial|tracking|isbn|sku|part|ticket|version|build|release|id|ref|timestamp|mac|"
    "available|hosted|look|online|found"
)


def _preceded_by(keywords: str) -> str:
    return rf"`before` RLIKE r'(?iu)\b({keywords})\b\D*$'"


_FEATURES = {
    **{f"from_pattern_{index}": f"pattern = {index}" for index in range(len(PATTERNS))},
    "n_digits": f"least(length({_DIGITS}), 20)",
    "n_groups": "least(regexp_count(value, '[A-Za-z0-9]+'), 9)",
    "n_separator_kinds": "least(size(array_distinct(regexp_extract_all(value, '[^A-Za-z0-9]', 0))), 4)",
    "has_issuer_digit": "value RLIKE '^[2-6]'",
    "has_plus": "startswith(value, '+')",
    "has_brackets": r"value RLIKE r'[\[({]'",
    "has_spelled_dot": f"value RLIKE r'{_DOT}'",
    "has_double_colon": "contains(value, '::')",
    "passes_luhn": _PASSES_LUHN,
    "has_octets": _HAS_VALID_OCTETS,
    "joined_before": r"`before` RLIKE r'[A-Za-z0-9][._/#-]?\z'",
    "joined_after": "`after` RLIKE '^[._/-]?[A-Za-z0-9]'",
    "has_cue": f"CASE kind {' '.join(f'WHEN {kind!r} THEN {_preceded_by(keywords)}' for kind, keywords in CONTEXT_KEYWORDS.items())} END",
    "has_counter_cue": _preceded_by(NEGATIVE_KEYWORDS),
}


@dataclass(frozen=True)
class SpanModel:
    """Boosted-tree span classifier with Platt scaling and a probability threshold for each kind."""

    trees: list[ObliviousTree]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self) -> Column:
        """Return the calibrated probability that a row from ``find_candidate_spans`` is personal data."""
        leaves = ", ".join(tree.sql(list(_FEATURES)) for tree in self.trees)
        margin = F.expr(
            f"aggregate(array({leaves}), 0D, (total, leaf) -> total + leaf)"
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))

    def threshold(self) -> Column:
        """Return the decision threshold for a row's ``kind``."""
        return F.coalesce(
            *(
                F.when(F.col("kind") == kind, threshold)
                for kind, threshold in self.thresholds.items()
            )
        )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return the candidate spans matched by ``PATTERNS``, with their integer features."""
    matches = find_spans(
        select_texts(docs).where(F.col("text").rlike(_CANDIDATE_PREFILTER)),
        PATTERNS,
        CONTEXT_CHARS,
    )
    candidates = matches.where(
        F.col("certain") | (F.length("value") >= _MIN_CANDIDATE_CHARS)
    )
    features = (f"int({feature}) AS {name}" for name, feature in _FEATURES.items())
    return candidates.selectExpr(
        "doc_id", "pattern", "kind", "start", "`end`", "certain", *features
    )


def _min_cost_threshold(probs: np.ndarray, cells: Cells, miss_cost: float) -> float:
    """Return the threshold with the lowest error cost, breaking ties by distance to the Bayes-optimal threshold."""

    def cost(threshold: float) -> tuple[float, float]:
        errors = np.where(
            probs >= threshold,
            cells.totals - cells.positives,
            miss_cost * cells.positives,
        )
        return errors.sum(), abs(threshold - 1 / (1 + miss_cost))

    return min((step / 20 for step in range(1, 20)), key=cost)


def fit_span_model(
    docs: DataFrame,
    annotations: DataFrame,
    miss_cost: float = 2.0,
    max_cells: int = 20_000,
    n_trees: int = 40,
) -> SpanModel:
    """Train a model on documents and the ``doc_id``, ``kind``, ``start`` and ``end`` of all personal data in them.

    Spark aggregates the candidates by feature values, and the trees are fitted on the ``max_cells`` most frequent
    combinations. A quarter of the documents is held out for probability calibration and threshold selection, where
    ``miss_cost`` is the cost of a false negative relative to a false positive.
    """
    join_keys = ["doc_id", "kind", "start", "end"]
    labelled = find_candidate_spans(docs).join(
        annotations.select(*join_keys, F.lit(1).alias("label")).distinct(),
        join_keys,
        "left",
    )
    cell_counts = labelled.groupBy(
        in_fold(0, 4).alias("held_out"), "kind", *_FEATURES
    ).agg(F.count("label").alias("positives"), F.count("*").alias("total"))
    rows = (
        cell_counts.orderBy(F.desc("total"), F.xxhash64(*cell_counts.columns))
        .limit(max_cells)
        .collect()
    )
    held_out = np.array([row.held_out for row in rows])
    kinds = np.array([row.kind for row in rows])
    if held_out.all() or not held_out.any():
        raise ValueError(
            "too few annotated candidates to both fit and calibrate a model"
        )
    matrix = np.array([row[2:] for row in rows])
    cells = Cells(matrix[:, :-2], matrix[:, -2], matrix[:, -1])

    trees = fit_trees(cells.where(~held_out), n_trees, depth=4, learning_rate=0.4)
    margins = sum(tree.predict(cells.features) for tree in trees)
    slope, intercept = fit_calibration(margins[held_out], cells.where(held_out))
    probs = sigmoid(slope * margins + intercept)
    masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _min_cost_threshold(probs[mask], cells.where(mask), miss_cost)
        for kind, mask in masks.items()
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return detected spans: ``doc_id``, ``pattern``, ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Spans marked ``certain`` are always returned. Other spans must meet their threshold and not be contained in
    another detected span. A null or empty text yields no rows, and a duplicate ``doc_id`` is processed once. Use
    ``spans.redact`` to mask the results.
    """
    return (
        find_candidate_spans(docs)
        .withColumn("probability", model.probability())
        .where(F.col("certain") | (F.col("probability") >= model.threshold()))
        .drop(*_FEATURES)
        .withColumn("reach", max_preceding_span_end())
        .where("certain OR `end` > reach")
        .drop("reach")
    )
