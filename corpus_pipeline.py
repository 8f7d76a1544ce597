"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve the input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.cli import session
from footfall.llm.corpus import read_benchmark, read_documents, read_labels
from footfall.llm.decontamination import drop_contaminated
from footfall.llm.jaccard import drop_similar_documents
from footfall.llm.mixing import mix_sources, build_mixed_documents, cyclic_weights
from footfall.llm.quality_model import fit_quality_model
from footfall.llm.queries import (
    GOOD_FROM,
    MAX_EPOCHS,
    MIX_VOLUME,
    SHARDS,
    SOURCE_WEIGHTS,
)
from footfall.llm.sharding import assign_shards, write_shards
from footfall.llm.stages import summarize_stages, run_stages


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and keep the rows that meet the score threshold.

    All rows are kept if there are no labels. Null text is scored as empty, and duplicates are scored independently.
    """
    model = fit_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    return docs.filter(model.score() >= GOOD_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (Jaccard threshold 0.8, five-word shingles).

    Duplicate rows are collapsed into one. Texts without words never match and are kept.
    """
    return drop_similar_documents(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null texts, empty texts and uncontaminated duplicates are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each row zero, one or two times.

    A null source is treated as its own source. Texts without words are dropped.
    """
    return build_mixed_documents(
        mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS)
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicate and all-null rows."""
    return assign_shards(docs, shards=SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared directory."""
    return run_stages(read_documents(spark, sf_dir), STAGES, sf_dir)["sharding"]


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("corpus_pipeline", description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the shards and the funnel"
    )
    parser.add_argument(
        "--work", help="folder for the stages' results; give it again to resume a run"
    )
    args = parser.parse_args(argv)
    docs = read_documents(session("footfall corpus pipeline"), args.data)
    results = run_stages(docs, STAGES, args.data, args.work)
    write_shards(results["sharding"], f"{args.output}/shards")
    summarize_stages({"input": docs} | results).write.parquet(f"{args.output}/funnel")


if __name__ == "__main__":
    main()
