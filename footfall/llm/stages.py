"""Sequential pipeline stages with Parquet checkpoints, so a failed run resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from footfall.storage import SHUFFLE_CLEANUP_SETTING, Folder, new_folder, setting

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """Run the stages and return their outputs by name, in order, read back from ``work_dir`` or a new shared folder.

    A stage is skipped if ``work_dir`` has a completed checkpoint built from the previous stage's output. The
    directory is assumed to match this corpus and configuration. Each attempt writes to a new
    subdirectory, and nothing is ever deleted.
    """
    spark = docs.sparkSession
    checkpoint_dir = Folder(spark, work_dir or new_folder(spark, "stages"))
    results = {}
    checkpoint_id = "input"
    for name, stage in stages:
        attempts_dir = f"{name}/from-{checkpoint_id}"
        completed_ids = sorted(
            marker.split("/")[-2]
            for marker in checkpoint_dir.matching(f"{attempts_dir}/*/_SUCCESS")
        )
        checkpoint_id = completed_ids[0] if completed_ids else uuid.uuid4().hex
        path = checkpoint_dir.child(f"{attempts_dir}/{checkpoint_id}")
        if not completed_ids:
            writer = stage(spark, docs, data_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
                writer.parquet(path)
        results[name] = docs = spark.read.parquet(path)
    return results


def summarize_stages(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count the retained ``documents`` and ``text_bytes`` per ``stage_no``, ``stage`` and ``source``.

    Null sources form their own group, null text counts as zero bytes, and duplicate rows are all counted.
    """
    stage_outputs = (
        docs.select(
            lit(stage_no).alias("stage_no"), lit(name).alias("stage"), "source", "text"
        )
        for stage_no, (name, docs) in enumerate(results.items())
    )
    text_bytes = F.sum(coalesce(octet_length("text"), lit(0))).alias("text_bytes")
    by_source = reduce(DataFrame.union, stage_outputs).groupBy(
        "stage_no", "stage", "source"
    )
    return by_source.agg(count("*").alias("documents"), text_bytes)
