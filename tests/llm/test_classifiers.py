"""Classifiers: held-out accuracy on the test tables, and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cadenza.llm import language, licences, noisy_channel, quality, queries, toxicity, training

ODD = "doc_id long, text string, lang string, source string, label string"


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("query, label", [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, folder, query, label):
    scores = query(spark, folder)
    assert scores.count() == queries.documents(spark, folder).count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
    held = scores.where("held_out").join(truth, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col("truth")).cast("int"))).first()[0] > 0.93


def test_languages(spark, folder):
    found = queries.languages(spark, folder).where("held_out").join(queries.documents(spark, folder).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_rare_languages_and_labels_are_learned(spark, monkeypatch):
    """Made-up texts, of which one in 400 has the rare language and label."""
    monkeypatch.setattr(language, "SAMPLE", 100)
    rng = random.Random(4)
    common, rare = "the house on the hill is old and white".split(), "zuk vex qarro juxxi wyqqa kezzo".split()
    rows = [(i, " ".join(rng.choices(common if i % 400 else rare, k=30)), "common" if i % 400 else "rare", int(i % 400 == 0)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    found = docs.where("label = 1").select(language.identify(F.col("text"), language.fit(docs)).lang).collect()
    assert [r[0] for r in found] == ["rare"] * 10
    learned = training.labelled_texts(docs, docs.select("doc_id", "label"), 100).toPandas()
    assert learned["label"].sum() >= 5 and len(learned) < 150


def test_scores_are_probabilities_in_the_corpus():
    x = list(np.random.default_rng(1).normal(size=(2000, 3)))
    label = np.arange(2000) % 2
    trees = training.fit_trees(pd.DataFrame({"x": x, "label": label, "chance": np.where(label, 1.0, 0.01)}), 3)
    assert 0.005 < trees.predict(np.array(x)).mean() < 0.02


def test_odd_texts_get_scores(spark, folder):
    odd = spark.createDataFrame([(1, None, None, "a", "x"), (1, "", "en", None, None), (2, "123 !!", "en", "a", "x"), (3, "ab " * 300_000, "en", "a", "x")], ODD)
    labels = queries.labels(spark, folder, "quality")
    for module in (quality, toxicity):
        for known in (odd, odd.limit(0)):  # nothing to learn from
            model = module.fit(known, labels)
            assert all(0 <= r[0] <= 1 for r in odd.select(module.score(F.col("text"), model)).collect())
    for known in (odd, odd.limit(0)):
        langs = [r[0].lang for r in odd.select(language.identify(F.col("text"), language.fit(known))).collect()]
        assert langs[:3] == ["und"] * 3


def test_disguised_words_are_restored(spark):
    """Made-up disguises of insults."""
    rng = random.Random(1)
    known = "the idiot said that moron and clown are stupid trash of the house in town with other people".split()
    docs = spark.createDataFrame([(i, " ".join(rng.choices(known, k=60))) for i in range(50)], "doc_id long, text string")
    costs = noisy_channel.letter_costs(docs)
    for disguised, word in {"1d10t": "idiot", "m0r0n": "moron", "i.d.i.o.t": "idiot", "idiooooot": "idiot", "cl0wn!!": "clown", "$tupid": "stupid", "house": "house"}.items():
        assert noisy_channel.restore(disguised, costs) == word


def test_spaced_out_words_are_joined(spark):
    """Made-up insults."""
    rng = random.Random(1)
    known = "you are a idiot y the said that it is in town of house stupid people".split()
    docs = spark.createDataFrame([(i, " ".join(rng.choices(known, k=60))) for i in range(50)], "doc_id long, text string")
    costs = noisy_channel.letter_costs(docs)
    words = toxicity.WordWeights({"idiot.": 4.0, "stupi": 4.0}, costs)
    for spaced, restored in {"you i d i o t !": "you idiot", "you are a i d i o t": "you are a idiot", "y i d i o t": "y idiot", "the id iot said": "the idiot said",
                             "s t u p i d i d i o t": "stupid idiot", "you 1 d 1 0 t": "you idiot", "it is in the town": "it is in the town"}.items():
        assert " ".join(noisy_channel.restore(w, costs) for w in words.words(spaced)).strip() == restored
    assert words.findings("s t u p i d i d i o t")[0] == 2


def test_licence_notices(spark, folder):
    docs = queries.documents(spark, folder).limit(200).select("doc_id", "text")
    texts = {1: ("Plain text.\nReleased under the MIT License.", ["mit"]), 2: ("licensed under the apache license version 2.0", ["apache-2.0"]),
             3: ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
             4: ("The public library is open under the old bridge.", []), 5: (None, []), 6: ("", []),
             7: ("Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.", ["cc-by-nc"] * 2), 8: ("Licensed under CC BY 4.0.", ["cc-by"])}
    added = spark.createDataFrame([(-i, t) for i, (t, _) in texts.items()], "doc_id long, text string")
    found = licences.notices(docs.unionByName(added)).where("doc_id < 0").orderBy("doc_id", "paragraph").collect()
    assert {i: [r.family for r in found if r.doc_id == -i] for i in texts} == {i: families for i, (_, families) in texts.items()}
    assert licences.notices(added.limit(0)).count() == 0


def test_other_disguises_of_known_words(spark):
    """Made-up texts: insults cut into longer pieces, with a letter doubled, accents or letters of other scripts."""
    docs = spark.createDataFrame([(i, "the idiot said that stupid people are in the moron house of the town") for i in range(50)], "doc_id long, text string")
    words = toxicity.WordWeights({"idiot.": 4.0, "stupid.": 4.0, "moron.": 4.0}, noisy_channel.letter_costs(docs))
    for text in ("you stup id", "idio t!", "that mor on said", "iddiot", "an ïdïot", "іdiоt", "stup i d people"):
        assert words.findings(text)[0] == 1, text
    for text in ("the people are in the house", "more on that", "да, это дом", "the study said", "", None):
        assert words.findings(text)[0] == 0, text


def test_letters_of_all_scripts_count_as_letters(spark):
    """Made-up words: a Cyrillic word is no row of word ends."""
    costs = noisy_channel.letter_costs(spark.createDataFrame([(1, "дом дом дом 𝔘"), (2, None)], "doc_id long, text string"))
    assert costs[0, 27, 27] < costs[0, 27, 0]
