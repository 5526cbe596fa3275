"""Tests for spaced-seed decontamination against a brute-force check of every alignment."""

import random
import re

import pytest

from tallyhall.llm import decontamination, queries
from tallyhall.llm.decontamination import (
    SeedFamily,
    drop_contaminated,
    find_contamination,
)
from tallyhall.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import make_df, collect_rows


def tokens_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_overlaps(text, items):
    tokens = dict(enumerate(tokens_of(text)))
    overlaps = []
    for item_id, item in enumerate(map(tokens_of, items)):
        for offset in range(-len(item), len(tokens)) if len(item) >= 7 else ():
            matches = [tokens.get(offset + i) == token for i, token in enumerate(item)]
            if max(sum(matches[i : i + 16]) for i in range(len(item))) >= min(
                13, len(item)
            ):
                overlaps.append((item_id, offset, len(item), sum(matches)))
    return overlaps


def make_benchmark(spark, items):
    return make_df(spark, SCHEMAS["benchmark"], enumerate(items))


@pytest.mark.parametrize("broadcast_limit", [0, decontamination.MAX_BROADCAST_SEEDS])
def test_overlaps_match_brute_force(spark, as_if_large, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_limit)
    rng = random.Random(0)
    items = [
        generate_text(seed, size)
        for seed, size in enumerate([6, 7, 12, 13, 16, 20, 40, 60])
    ]
    texts = [*EDGE_CASE_TEXTS, *items, items[-1].upper().replace(" ", ",\n")]
    for seed in range(120):
        item = rng.choice(items)
        size = len(item.split())
        positions = rng.sample(range(size), rng.randint(0, size // 3))
        words = replace_words(item, positions).split()
        excerpt = words[rng.randint(0, 2) : size - rng.randint(0, 2)]
        texts.append(
            " ".join(
                [
                    generate_text(100 + seed, rng.randint(0, 9)),
                    *excerpt,
                    generate_text(seed, seed % 3),
                ]
            )
        )
    items += [None, ""]
    actual = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    actual = sorted(actual.select("doc_id", "overlaps", "contaminated").collect())
    expected = [reference_overlaps(text, items) for text in texts]
    assert actual == [
        (doc_id, overlaps, bool(overlaps)) for doc_id, overlaps in enumerate(expected)
    ]
    assert 30 < sum(map(bool, expected)) < 110


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    item = generate_text(1, 30)
    contaminated_rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, f"{generate_text(2, 200_000)} {item}"),
    ]
    clean_rows = [(1, "clean"), (3, None), (3, None), (None, "")]
    docs = documents(spark, contaminated_rows + clean_rows)
    benchmark = make_benchmark(spark, [item])
    clean_df = drop_contaminated(docs, benchmark.union(benchmark))
    assert clean_df.columns == docs.columns
    assert collect_rows(clean_df.select("doc_id", "text")) == clean_rows


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [generate_text(1, 30)])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents(spark, [generate_text(1, 30)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedFamily(masks=["111111"])


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(tokens_of(row["text"]))
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    docs = read_sample_rows(sample_dir, "documents")
    texts = {doc["doc_id"]: " ".join(tokens_of(doc["text"])) for doc in docs}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    assert {row.doc_id for row in actual if row.contaminated} == expected_ids != set()
