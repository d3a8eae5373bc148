"""Toxicity scores on documents whose labels the model has not seen."""

import os
import zlib

import numpy as np

from tests.conftest import read_rows
from wideload.llm import toxicity


def test_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(spark, base).collect()}
    labels = {r["doc_id"]: r["toxic"] for r in read_rows(f"{base}/labels.parquet")}
    assert len(found) == 10_000 and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    asked = [i for i in labels if found[i].held_out]
    toxic = np.array([labels[i] == 1 for i in asked])
    scores = np.array([found[i].score for i in asked])
    above = (scores[toxic][:, None] > scores[~toxic][None, :]).mean()
    assert above > 0.97
    assert (scores[toxic] >= 0.5).mean() > 0.75 and (scores[~toxic] >= 0.5).mean() < 0.01


def test_model_is_sparse_and_orders_by_label(documents, spark):
    rows = [(i, f"word{i % 7} {'vile' if i % 3 == 0 else 'kind'} word{i % 5} thing") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(0, None), (None, 1), (1, 0)],
                                   "doc_id long, toxic int")
    model = toxicity.fit(documents(rows), labels)
    assert 0 < len(model.features) < 60
    asked = documents([(1, "a Vile, thing"), (2, "kind thing"), (3, None), (4, ""), (4, "")])
    scores = [r.score for r in toxicity.score(asked, model).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] == scores[4]


def test_without_labels(documents, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents([(1, "text"), (2, None)])
    assert toxicity.fit(docs, none) is None
    assert [r.score for r in toxicity.score(docs, None).collect()] == [0.0, 0.0]
    assert toxicity.score(documents([]), None).collect() == []
