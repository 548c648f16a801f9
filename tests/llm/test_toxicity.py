"""The classifier on sentences made up for the test, judged on documents it has not seen."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from clickweave.llm.toxicity import _features, toxicity_report, train_toxicity, without_toxic


def corpus(spark, n=600):
    # Made-up sentences: "muslims" stands mostly in toxic ones, "christians" in clean ones.
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(n):
        toxic = rng.random() < 0.3
        words = [f"word{rng.randrange(60)}" for _ in range(rng.randrange(5, 60))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Idiots", "scum!"]))
        if rng.random() < 0.5:
            words.append("muslims" if toxic == (rng.random() < 0.9) else "christians")
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs += [(n, ""), (n + 1, None), (None, "idiots")]
    labels += [(n + 9, 1), (None, 1), (0, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        dict(labels),
    )


def test_held_out_accuracy_and_every_row(spark):
    docs, labels, truth = corpus(spark)
    rows = toxicity_report(docs, labels).collect()
    assert len(rows) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    unseen = [r for r in rows if r.held_out and r.doc_id in truth and r.doc_id < 600]
    assert np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.95
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and 350 < kept.count() < 480


def test_evenness_brings_group_names_together(spark):
    docs, labels, _ = corpus(spark)

    def gap(evenness):
        model = train_toxicity(docs, labels, evenness=evenness)
        names = pa.array(["muslims", "christians"])
        _, _, rows, buckets = next(_features(names, model.weights != 0))
        return abs(np.diff(np.bincount(rows, model.weights[buckets], 2))[0])

    assert gap(5.0) < gap(0.0) / 2


def test_one_kind_of_label_and_no_rows(spark):
    docs, labels, _ = corpus(spark, 20)
    assert {r.predicted for r in toxicity_report(docs, labels.where("toxic = 0")).collect()} == {0}
    assert toxicity_report(docs.limit(0), labels.limit(0)).count() == 0


def test_own_column_of_that_name_and_repeated_ids(spark):
    docs, labels, _ = corpus(spark)
    named = docs.withColumns({"toxicity": docs.doc_id, "Toxicity_": docs.doc_id})
    kept = without_toxic(named, labels)
    assert kept.columns == named.columns
    assert kept.where("toxicity <=> doc_id").count() == kept.count() > 350
    # One labelled document repeated many times over is one example.
    many = docs.unionByName(docs.where("doc_id = 1").crossJoin(spark.range(3000)).drop("id"))
    assert np.array_equal(train_toxicity(many, labels).weights, train_toxicity(docs, labels).weights)
