import os
import random

import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_values
from tests.llm.corpora import documents, random_sentence, make_edge_case_docs
from tripflow.llm import qgram_filter
from tripflow.llm.decontamination import drop_contaminated, find_leaks
from tripflow.llm.qgram_filter import PassageIndex, MatchTolerance


def min_edit_distance(passage, text):
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (text_char != passage_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng):
    """Corrupt the text with ``n_edits`` random deletions, substitutions or insertions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "é" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(30, 0.2, 4, 12)]
)
@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
def test_qgram_filter_matches_full_alignment(tolerance, hits_at_once, monkeypatch):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(5)

    def random_text(length):
        return "".join(rng.choices("abcš", k=length))

    passages = [
        random_text(rng.randint(tolerance.min_chars, tolerance.passage_chars))
        for _ in range(4)
    ]
    texts = [
        random_text(rng.choice([0, 9]))
        + apply_random_edits(rng.choice(passages), rng.randrange(12), rng)
        + random_text(i % 3)
        for i in range(80)
    ]
    index = PassageIndex(pa.array(passages), tolerance)
    actual = {}
    for text_idx, passage_idx, start, end, edits in index.search(
        pa.array(texts)
    ).tolist():
        assert (
            min_edit_distance(passages[passage_idx], texts[text_idx][start:end])
            <= edits
        )
        actual[text_idx, passage_idx] = min(
            edits, actual.get((text_idx, passage_idx), edits)
        )
    distances = {
        (text_idx, passage_idx): min_edit_distance(
            passages[passage_idx], texts[text_idx]
        )
        for text_idx in range(len(texts))
        for passage_idx in range(len(passages))
    }
    assert actual == {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[1]]
    }
    assert 10 < len(actual) < 75


def test_finds_exact_edited_and_partial_leaks_with_edge_case_rows(spark):
    item = random_sentence(1, 60)
    short_item = random_sentence(2, 8)
    null_id_item = random_sentence(3, 20)
    filler = random_sentence(4, 100_000)
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, short_item),
            (None, null_id_item),
            (3, "yes"),
            (4, None),
            (5, ""),
        ],
    )
    texts = {
        1: f"😀 {item} end",
        2: item.upper().replace(" ", " \n "),
        3: apply_random_edits(item, 20, random.Random(6)),
        4: f"{random_sentence(5, 30)}#{item[48:240]}#",
        5: f"{filler} {short_item}",
        6: null_id_item,
        7: f"yes {item[:60]} {filler}",
        8: short_item[:25],
        9: short_item[25:],
        10: None,
        11: "",
    }
    docs = make_edge_case_docs(spark, texts)
    leaks = collect_sorted_values(
        find_leaks(docs, items), "doc_id", "item_id", "start", "end", "edits"
    )
    assert [leak for leak in leaks if leak[0] != 3] == [
        (1, 1, 2, 2 + len(item), 0),
        (2, 1, 0, len(texts[2]), 0),
        (4, 1, len(texts[4]) - 193, len(texts[4]) - 1, 0),
        (5, 2, len(filler) + 1, len(texts[5]), 0),
        (6, None, 0, len(null_id_item), 0),
    ]
    clean_docs = drop_contaminated(docs, items, index_passages=5)
    assert clean_docs.dtypes == docs.dtypes and collect_sorted_values(
        clean_docs, "doc_id"
    ) == [7, 8, 9, 10, 11]


def test_excerpts_are_found_at_every_offset(spark):
    item = random_sentence(7, 60)
    words = item.split()
    excerpts = [item[start : start + 96] for start in range(len(item) - 95)]
    excerpts += [
        " ".join(words[start : start + 13]) for start in range(len(words) - 12)
    ]
    docs = documents(
        spark,
        enumerate(
            f"{'#' * 20}{excerpt}{'#' * 20}" for excerpt in [*excerpts, item[100:140]]
        ),
    )
    items = benchmark(spark, {1: item})
    assert collect_sorted_values(
        find_leaks(docs, items), "doc_id", "start", "end", "edits"
    ) == [(doc_id, 20, 20 + len(excerpt), 0) for doc_id, excerpt in enumerate(excerpts)]
    assert collect_sorted_values(drop_contaminated(docs, items), "doc_id") == [
        len(excerpts)
    ]


@pytest.mark.parametrize("hits_at_once", [50, 1_000_000])
def test_edited_excerpts_match_full_alignment_of_every_passage(
    hits_at_once, monkeypatch
):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(8)
    items = [random_sentence(8, 10), random_sentence(9, 10)]
    texts = [
        apply_random_edits(
            rng.choice(items)[rng.randrange(30) :][:32], rng.randrange(12), rng
        )
        for _ in range(40)
    ]
    expected, actual = {}, {}
    for item_idx, item in enumerate(items):
        ngrams = [" ".join(item.split()[start : start + 5]) for start in range(6)]
        passages = [item[start : start + 30] for start in range(len(item) - 29)]
        for passage in passages + [ngram for ngram in ngrams if 12 <= len(ngram) < 30]:
            for text_idx, text in enumerate(texts):
                if (edits := min_edit_distance(passage, text)) <= len(passage) // 8:
                    expected[text_idx, item_idx] = min(
                        edits, expected.get((text_idx, item_idx), edits)
                    )
    index = PassageIndex(
        pa.array(items), MatchTolerance(30, 0.125, 4, 12, passage_words=5)
    )
    for text_idx, item_idx, _, _, edits in index.search(pa.array(texts)).tolist():
        actual[text_idx, item_idx] = min(edits, actual.get((text_idx, item_idx), edits))
    assert actual == expected and 5 < len(actual) < 35


def test_indexes_are_built_on_executors_with_one_block_per_plan(spark, monkeypatch):
    texts = {doc_id: random_sentence(doc_id, 20) for doc_id in range(9)}
    original_init = PassageIndex.__init__
    driver_pid = os.getpid()

    def init_on_executor_only(*args):
        if os.getpid() == driver_pid:
            raise AssertionError("an index was built outside a task")
        original_init(*args)

    monkeypatch.setattr(PassageIndex, "__init__", init_on_executor_only)
    leaks = find_leaks(
        documents(spark, texts), benchmark(spark, texts), index_passages=5
    )
    assert (
        leaks._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_values(leaks, "doc_id", "item_id") == [
        (doc_id, doc_id) for doc_id in texts
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, {1: random_sentence(1, 50)})
    items = benchmark(spark, {})
    assert (
        find_leaks(docs, items).isEmpty()
        and drop_contaminated(docs, items).count() == 1
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(ValueError, match="error_rate"):
        MatchTolerance(error_rate=0.125)
