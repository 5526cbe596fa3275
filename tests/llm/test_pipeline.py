"""End-to-end tests for the five pipeline stages. Low-quality and contaminated texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tallyhall.llm.tables import SCHEMAS
from tallyhall.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text, replace_words
from tests.support import make_df

BENCHMARK_ITEM = generate_text(999, 30)


def write_input_dir(spark, folder, doc_rows):
    make_df(spark, SCHEMAS["documents"], doc_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, SCHEMAS["benchmark"], [(0, BENCHMARK_ITEM)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    sources = ["big"] * 80 + ["small"] * 8 + [None] * 7
    clean = [
        (n, generate_text(n, 100), None, source) for n, source in enumerate(sources)
    ]
    clean.append((95, generate_text(95, 200_000)))
    low_quality = [(200, None), (201, "")]
    low_quality += [
        (202 + n, generate_text(n, 99).replace(" ", "### ")) for n in range(9)
    ]
    duplicates = [clean[0], (300, clean[1][1]), (301, replace_words(clean[2][1], [50]))]
    duplicates.append((None, generate_text(302, 100)))
    contaminated = (
        400,
        f"{generate_text(400, 100)} {replace_words(BENCHMARK_ITEM, [7, 15, 23])}",
    )
    docs = documents(spark, [*clean, *low_quality, *duplicates, contaminated])
    folder = write_input_dir(spark, tmp_path, [])
    columns, dropped = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        input_ids = Counter(row.doc_id for row in docs.select("doc_id").collect())
        docs = materialize(stage(spark, docs, folder), name)
        dropped[name] = input_ids - Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
    assert dropped["quality_rules"] == Counter(row[0] for row in low_quality)
    assert dropped["near_dedup"] == Counter(row[0] for row in duplicates)
    assert dropped["decontamination"] == {400: 1}
    assert {sources[doc_id] for doc_id in dropped["mixing"]} == {"big"}
    assert not dropped["sharding"]


def test_each_shard_preserves_mix_order(spark, as_if_large):
    sources = ["big"] * 6_000 + ["small"] * 2_001 + [None] * 7
    docs = documents(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )
    mixed_df = corpus_pipeline.mix(spark, docs, "")
    ordered_ids = [row.doc_id for row in mixed_df.collect()]
    rows_by_id = {
        r.doc_id: r
        for r in corpus_pipeline.shard(spark, mixed_df.repartition(3), "").collect()
    }
    assert len(rows_by_id) == len(ordered_ids) < len(sources)
    shard_sizes = Counter()
    for row in map(rows_by_id.get, ordered_ids):
        assert row.slot == shard_sizes[row.shard]
        shard_sizes[row.shard] += 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_dir(spark, tmp_path, []))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
