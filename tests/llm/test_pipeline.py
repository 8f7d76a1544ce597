"""End-to-end tests for the corpus pipeline stages, including edge-case and empty input."""

import random
from collections import Counter

from pyspark.sql.functions import desc

from corpus_pipeline import STAGES, main, run
from footfall.llm.corpus import read_benchmark, read_documents, read_labels
from footfall.storage import materialize
from tests.llm.corpora import (
    make_edge_case_rows,
    apply_random_edits,
    frame,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def test_stages_remove_injected_documents_and_retain_valid_ones(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    documents = read_documents(spark, data_dir)
    high_quality = documents.join(
        read_labels(spark, data_dir, "quality").filter("label = 1"), "doc_id"
    ).orderBy(desc("n_chars"))
    high_quality, benchmark_text = (
        high_quality.collect(),
        read_benchmark(spark, data_dir).first().text,
    )
    # Inject a low-quality document, a near-duplicate and a benchmark-contaminated document.
    injected = [
        (5001, "!! ".join(high_quality[5].text.upper().split()[:30] * 8)),
        (5002, apply_random_edits(random.Random(0), high_quality[6].text, 2)),
        (5003, f"{high_quality[7].text[:1500]} {benchmark_text}"),
    ]
    docs = with_conflicting_columns(
        documents.union(
            frame(
                spark,
                injected
                + make_edge_case_rows()
                + [(None, high_quality[8].text[:900])] * 2,
            )
        )
    )
    input_dtypes, outputs = docs.dtypes, []
    for name, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        outputs.append(docs.collect())
    filtered, deduped, clean, mixed, sharded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert (
        5001 not in filtered
        and {row.doc_id for row in high_quality} | {5002, 5003} <= filtered.keys()
    )
    assert (
        5002 not in deduped
        and 5003 in deduped
        and (filtered[None], deduped[None]) == (2, 1)
    )
    assert (
        len({row.text for row in outputs[1]}) == len(outputs[1]) > 0.8 * len(outputs[0])
    )
    benchmark = [row.text for row in read_benchmark(spark, data_dir).collect()]
    assert deduped - clean == Counter(
        row.doc_id
        for row in outputs[1]
        if any(s in (row.text or "") for s in benchmark)
    )
    tokens_before, tokens_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in outputs[2:4]
    )
    assert mixed <= clean + clean and 1.4 < tokens_after / tokens_before < 1.6
    assert sharded == mixed and len(
        {(row.shard, row.slot) for row in outputs[4]}
    ) == len(outputs[4])


def test_cli_writes_shards_and_stage_summary(spark, data_root, tmp_path):
    main(
        [
            "--data",
            f"{data_root}/sf0.001",
            "--output",
            f"{tmp_path}/out",
            "--work",
            f"{tmp_path}/work",
        ]
    )
    counts = dict(
        spark.read.parquet(f"{tmp_path}/out/funnel")
        .groupBy("stage")
        .sum("documents")
        .collect()
    )
    assert (
        counts["input"]
        > counts["quality_classifier"]
        > counts["jaccard_join"]
        >= counts["decontamination"]
    )
    assert (
        counts["source_mixing"]
        == counts["sharding"]
        == spark.read.parquet(f"{tmp_path}/out/shards").count()
    )


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    sharded = run(spark, write_corpus(tmp_path))
    assert (
        sharded.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and sharded.isEmpty()
    )
