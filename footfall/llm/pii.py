"""Detect and redact PII using gradient-boosted trees over candidate spans.

High-recall generators produce overlapping candidates. Boosted trees score each one on format and
context features, isotonic regression on held-out examples calibrates the score to a probability, and a
threshold per PII type selects the spans to redact. Spans identifiable as PII by format alone, such as
a card number with a valid check digit, are always selected. Detection is a single pass with no shuffle.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from footfall.llm.batches import Columns, apply_to_texts, map_texts, sanitize_text
from footfall.llm.boosting import BoostedTrees, fit_boosted_trees
from footfall.llm.calibration import Calibration, fit_isotonic
from footfall.llm.pii_candidates import PII_TYPES, Span, generate_candidates
from footfall.operators.bounded import bounded_sample, uniform_hash
from footfall.storage import materialize

DETECTED_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"


@dataclass(frozen=True)
class Detector:
    """Detects PII spans in full texts. Null text is treated as empty and yields no spans."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the detected spans, sorted by start and then ``PII_TYPES`` order. Offsets are in code points."""

        def detect_spans(texts: pa.Array) -> list[list[tuple]]:
            return [
                [(*span, probability) for span, probability in detections]
                for detections in self.find(texts)
            ]

        return apply_to_texts(detect_spans, DETECTED_SPANS_SCHEMA, text)

    def redacted(self, text: Column | str = "text") -> Column:
        """Return the text with each detected span replaced by a placeholder such as ``<EMAIL>``."""

        def redact(texts: pa.Array) -> list[str]:
            return list(map(_redact_spans, texts.to_pylist(), self.find(texts)))

        return apply_to_texts(redact, "string", text)

    def find(self, texts: pa.Array) -> list[list[tuple[Span, float]]]:
        """Return the detected spans and their probabilities for each text."""
        detections_by_text = [[] for _ in range(len(texts))]
        if candidates := list(generate_candidates(texts)):
            text_ids, spans, features = zip(*candidates, strict=True)
            probabilities = self.calibration(
                self.trees.margins(np.array(features, float))
            )
            for text_id, span, probability in zip(
                text_ids, spans, probabilities.tolist(), strict=True
            ):
                if span.certain or probability >= self.thresholds[span.kind]:
                    detections_by_text[text_id].append((span, probability))
        return [
            _drop_redundant_spans(detections) if detections else detections
            for detections in detections_by_text
        ]


def fit_detector(
    annotated: DataFrame, precision: float = 0.97, max_candidates: int = 50_000
) -> Detector:
    """Fit a detector on texts with PII annotated in ``spans``, an array of ``(kind, start, end)``.

    At most ``max_candidates`` candidates are sampled and split 75/25 by text. The larger split trains the
    trees. The holdout is used for calibration and to choose, per PII type, the lowest threshold of at
    least 0.5 that achieves ``precision``. Null texts and null spans are treated as empty.
    """
    texts = annotated.select(
        sanitize_text().alias("text"), "spans", xxhash64("text").alias("lot")
    )
    labelled = map_texts(
        texts,
        _label_candidates,
        "lot bigint, kind string, label boolean, features array<double>",
    )
    sample = bounded_sample(
        materialize(labelled, "pii-candidates"), max_candidates, uniform_hash("lot")
    ).toArrow()
    text_hashes, pii_types, labels = (
        sample[name].to_numpy() for name in ("lot", "kind", "label")
    )
    is_holdout = text_hashes % 4 == 0
    if is_holdout.all() or not is_holdout.any():
        raise ValueError(
            "the annotated texts hold too few candidates to fit and calibrate a detector"
        )

    features = np.stack(sample["features"].to_numpy())
    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    margins, pii_types, labels = (
        trees.margins(features[is_holdout]),
        pii_types[is_holdout],
        labels[is_holdout],
    )
    calibration = fit_isotonic(margins, labels, np.ones(len(labels)))
    probabilities = calibration(margins)
    thresholds = {
        pii_type: _threshold_for_precision(
            probabilities[pii_types == pii_type],
            labels[pii_types == pii_type],
            precision,
        )
        for pii_type in PII_TYPES
    }
    return Detector(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``redacted`` text for each input row.

    Null text is treated as empty. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    return docs.select(
        "doc_id", detector.spans().alias("spans"), detector.redacted().alias("redacted")
    )


def _label_candidates(batch: pa.RecordBatch) -> Columns:
    annotations = [
        {(span["kind"], span["start"], span["end"]) for span in spans or ()}
        for spans in batch["spans"].to_pylist()
    ]
    candidates = list(generate_candidates(batch["text"]))
    return {
        "lot": [batch["lot"][text_id] for text_id, _, _ in candidates],
        "kind": [span.kind for _, span, _ in candidates],
        "label": [span[:3] in annotations[text_id] for text_id, span, _ in candidates],
        "features": [list(map(float, features)) for _, _, features in candidates],
    }


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities[probabilities >= 0.5], 0.5)):
        if (
            labels[probabilities >= threshold].sum()
            >= precision * (probabilities >= threshold).sum()
        ):
            return float(threshold)
    return 1.0


def _drop_redundant_spans(found: list[tuple[Span, float]]) -> list[tuple[Span, float]]:
    """Keep all ``certain`` spans, then any not yet fully covered, by descending probability and length."""
    covered = np.zeros(max(span.end for span, _ in found), bool)
    selected = []
    by_priority = sorted(
        found,
        key=lambda pair: (not pair[0].certain, -pair[1], pair[0].start - pair[0].end),
    )
    for span, probability in by_priority:
        if span.certain or not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append((span, probability))
    return sorted(
        selected,
        key=lambda pair: (pair[0].start, PII_TYPES.index(pair[0].kind), pair[0].end),
    )


def _redact_spans(text: str, found: Iterable[tuple[Span, float]]) -> str:
    parts, cursor = [], 0
    for span, _ in found:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
