"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from tests.comparing import collect_rows, collect_sorted_values
from tests.llm.corpora import documents, make_edge_case_docs
from tripflow.llm.boosting import Cells, fit_calibration, fit_trees, sigmoid
from tripflow.llm.personal_data import find_personal_data
from tripflow.llm.personal_formats import generate_annotated_phrases, fit_default_model
from tripflow.llm.spans import redact
from tripflow.session import literal_table

SPAN_COLUMNS = ("doc_id", "kind", "start", "end")
FRAGMENTS = "a|_|@|@b.c|.|.1|0.255|.256|+|+4| |-|(|)|007|4111|1111|😀".split("|")


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_default_model(spark)


def test_spans_marked_certain_match_reference_patterns(spark, model):
    rng = random.Random(9)
    texts = {
        doc_id: "".join(rng.choices(rng.sample(FRAGMENTS, 6), k=40))
        for doc_id in range(1200)
    }
    texts |= {
        -1: None,
        -2: "",
        -3: "a@b.c_d@e.f",
        -4: f"{'0' * 30}1.2.3.4 1.2.3.{'9' * 30} 999.1.2.3.4",
    }
    expected = [
        (doc_id, kind, *match.span())
        for doc_id, text in texts.items()
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    assert {kind for _, kind, *_ in expected} == set(REFERENCE_PATTERNS)
    texts |= {
        -5: "7" * 200_000 + "; a@b.c",
        -6: "x@y" + ".z" * 100_000,
        -7: "+1" + " 2" * 100_000,
    }
    expected += [(-5, "email", 200_002, 200_007), (-6, "email", 0, 200_003)]
    actual = find_personal_data(make_edge_case_docs(spark, texts), model)
    assert collect_sorted_values(actual.where("certain"), *SPAN_COLUMNS) == sorted(
        expected
    )


def test_redaction_depends_on_format_and_context(spark, model):
    expected = {
        "😀 Call (415) 555-0132 today": "😀 Call [PHONE] today",
        "my mobile is 4155550132": "my mobile is [PHONE]",
        "jo [at] example [dot] org wrote": "[EMAIL] wrote",
        "SSN: 219-09-9999.": "SSN: [SSN].",
        "from 2001:db8::8a2e:370 and 192.0.2.7": "from [IP] and [IP]",
        "4111111111111111 198.51.100.4": "[CARD] [IP]",
        "+1 (415) 555-0132 4111111111111111": "[PHONE] [CARD]",
        "<jo@192.0.2.7>": "<[EMAIL]>",
    }
    non_pii = [
        "order 4155550132",
        "part 219-09-9999",
        "4111111111111112",
        "at 12:30:45 on 2024-05-17, Version 2.0.",
    ]
    expected |= {
        text: text
        for text in [*non_pii, "the code is available at example.org", "", None]
    }
    docs = documents(spark, enumerate(expected))
    redacted_docs = redact(docs, find_personal_data(docs, model))
    assert collect_sorted_values(redacted_docs, "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_model_has_high_precision_and_improves_recall_over_rules_on_held_out_phrases(
    spark, model
):
    docs, annotations = generate_annotated_phrases(spark, range(100_000, 102_000))
    ground_truth = set(collect_rows(annotations.select(*SPAN_COLUMNS)))
    predicted = {
        row[:4]: row[4]
        for row in collect_rows(
            find_personal_data(docs, model).select(*SPAN_COLUMNS, "certain")
        )
    }
    true_positives = ground_truth & set(predicted)
    assert (
        len(true_positives) / len(ground_truth) > 0.97
        and len(true_positives) / len(predicted) > 0.95
    )
    assert sum(predicted[span] for span in true_positives) / len(ground_truth) < 0.5


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.array([(x, y) for x in range(4) for y in range(2)])
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 0)
    trees = fit_trees(
        Cells(features, labels * np.arange(20, 28), np.arange(20, 28)), 8, 2, 0.5
    )
    margins = sum(tree.predict(features) for tree in trees)
    features_df = literal_table(spark, features.tolist(), {"x": "int", "y": "int"})
    sql_margins = features_df.orderBy("x", "y").selectExpr(
        " + ".join(tree.sql("xy") for tree in trees)
    )
    assert ((margins > 0) == labels).all() and [
        row[0] for row in sql_margins.collect()
    ] == pytest.approx(margins)


def test_calibration_corrects_overconfident_margins():
    margins = np.linspace(-8, 8, 17)
    totals = np.full(17, 10_000)
    cells = Cells(margins, totals * sigmoid(margins / 4 - 1), totals)
    assert fit_calibration(margins, cells) == pytest.approx((0.25, -1), abs=0.01)
