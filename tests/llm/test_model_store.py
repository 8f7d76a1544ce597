"""Tests that models produce identical scores after being saved and loaded."""

import pytest
from pyspark.errors import AnalysisException

from footfall.llm.corpus import read_documents, read_labels
from footfall.llm.model_store import load_model, save_model
from footfall.llm.pii import fit_detector
from footfall.llm.pii_examples import generate_synthetic_examples
from footfall.llm.quality_model import fit_quality_model
from footfall.llm.toxicity import fit_toxicity_model


@pytest.mark.parametrize(
    "fit, label", [(fit_toxicity_model, "toxic"), (fit_quality_model, "quality")]
)
@pytest.mark.parametrize("labelled", ["true", "false"])
def test_classifier_save_load_round_trip(
    spark, data_root, tmp_path, fit, label, labelled
):
    docs = read_documents(spark, f"{data_root}/sf0.001")
    path = f"{tmp_path}/model"
    model = fit(
        docs, read_labels(spark, f"{data_root}/sf0.001", label).filter(labelled)
    )
    save_model(spark, model, path)
    before, after = zip(
        *docs.select(model.score(), load_model(spark, path).score()).collect()
    )
    assert before == after and (len(set(before)) > 1) == (labelled == "true")
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, path)


def test_detector_save_load_round_trip(spark, data_root, tmp_path):
    docs = read_documents(spark, f"{data_root}/sf0.001")
    path = f"{tmp_path}/model"
    detector = fit_detector(generate_synthetic_examples(docs), max_candidates=3000)
    save_model(spark, detector, path)
    before, after = zip(
        *docs.select(detector.spans(), load_model(spark, path).spans()).collect()
    )
    assert before == after and any(before)


def test_load_model_rejects_non_model_table(spark, data_root):
    with pytest.raises(ValueError, match="no model"):
        load_model(spark, f"{data_root}/sf0.001/labels.parquet")
