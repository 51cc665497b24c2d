"""Tests for the toxicity and language classifiers, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylens.llm import language, queries, toxicity
from staylens.llm.factorization import FactorizationMachine
from tests.llm.corpora import index_by_doc_id, documents, random_text


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    x = rng.random(6)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    interactions = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i in range(6) for j in range(i)
    )
    model = FactorizationMachine(np.array([0.2]), weights, factors)
    assert model.predict(x[None]) == pytest.approx(
        1 / (1 + np.exp(-0.2 - x @ weights - interactions))
    )


def test_learns_word_interactions_that_are_not_linearly_separable(spark):
    # Synthetic insults: each is toxic for one fictional group and non-toxic for the other.
    rng = random.Random(0)
    filler = random_text(0, 30).split()
    choices = [(rng.randrange(2), rng.randrange(2)) for _ in range(3_000)]
    texts = [
        " ".join(
            [
                ["Zorgs", "Blips"][group],
                *rng.sample(filler, 8),
                ["slimy!", "dry."][insult],
            ]
        )
        for group, insult in choices
    ]
    labels = [int(group == insult) for group, insult in choices]
    docs = documents(spark, texts, toxic=labels)

    def evaluate_accuracy(rank: int) -> float:
        model = toxicity.train(
            docs, docs.where("doc_id >= 500"), training_rows=2_000, rank=rank
        )
        rows = model.score(docs.where("doc_id < 500")).collect()
        return np.mean([(row.score >= 0.5) == row.toxic for row in rows])

    assert evaluate_accuracy(rank=8) > 0.98
    assert evaluate_accuracy(rank=0) < 0.8


def test_learns_interactions_of_rare_words_with_no_marginal_signal(spark):
    # Synthetic insults and groups. Each group is rarer than any filler word and toxic half the time.
    rng = random.Random(0)
    filler = random_text(0, 300).split()
    texts, labels = [], []
    for i in range(3_200):
        group, insult = i % 2, i // 2 % 2
        mention = ["Zorgs", "Blips"][group] if i < 440 else ""
        texts.append(
            " ".join([mention, *rng.sample(filler, 30), ["slimy!", "dry."][insult]])
        )
        labels.append(int(group == insult) if mention else insult)
    docs = documents(spark, texts, toxic=labels)
    model = toxicity.train(docs, docs.where("doc_id >= 200"))
    rows = model.score(docs.where("doc_id < 200")).collect()
    assert np.mean([(row.score >= 0.5) == row.toxic for row in rows]) > 0.95


def test_toxicity_auc_on_held_out_documents(spark, medium_data):
    rows = index_by_doc_id(queries.toxicity_scores(spark, medium_data))
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in rows.items())
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())
    scores_by_label = [], []
    for label in pq.read_table(f"{medium_data}/labels.parquet").to_pylist():
        if is_held_out(label["doc_id"]):
            scores_by_label[label["toxic"]].append(rows[label["doc_id"]]["score"])
    assert np.greater.outer(scores_by_label[1], scores_by_label[0]).mean() > 0.85


def test_language_accuracy_on_held_out_documents(spark, medium_data):
    rows = index_by_doc_id(
        queries.language_predictions(spark, medium_data).where("held_out")
    )
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    correct = [
        rows[d["doc_id"]]["lang_pred"] == d["lang"]
        for d in docs
        if is_held_out(d["doc_id"])
    ]
    assert len(correct) == len(rows) and np.mean(correct) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows.values())


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.language_predictions]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_data, tmp_path, query
):
    for name, overrides in {
        "documents": {"lang": "xx"},
        "labels": {"toxic": 1},
    }.items():
        source_table = pq.read_table(f"{small_data}/{name}.parquet")
        rows = [
            row | overrides if is_held_out(row["doc_id"]) else row
            for row in source_table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            tmp_path / f"{name}.parquet",
        )
    before, after = (
        index_by_doc_id(query(spark, str(data_dir)))
        for data_dir in (small_data, tmp_path)
    )
    assert after == {
        doc_id: pytest.approx(row, abs=1e-5) for doc_id, row in before.items()
    }


def test_kernel_counts_shared_ngrams_and_reduces_to_linear_weights(monkeypatch):
    monkeypatch.setattr(language, "_BLOCK_GRAMS", 16)
    texts = ["Banana band", "bandana", "été 日本語", "x", "aaaaaaaa"]
    padded = [f"    {text.lower()}    " for text in texts]
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    expected = np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngrams] for a in ngrams]
    )
    ngram_sets = language._NgramSets.of(pa.array(texts))
    landmarks = language._Landmarks.of(language._NgramSets.of(pa.array(texts[:3])))
    assert landmarks.kernel(ngram_sets) == pytest.approx(expected[:, :3])
    coefficients = np.random.default_rng(0).normal(size=(3, 2))
    linear_scores = ngram_sets.times(
        landmarks.grams, landmarks.fold(coefficients).__getitem__
    )
    assert linear_scores == pytest.approx(expected[:, :3] @ coefficients, abs=1e-5)


def test_learns_rare_scripts_and_marks_texts_without_letters_undetermined(spread):
    alphabets = {
        "latin": "abcdefg",
        "greek": "αβγδεζη",
        "kana": "あいうえおかき",
        None: "xyz",
    }
    labels = ["latin"] * 300 + ["greek"] * 5 + ["kana"] + [None] * 50
    texts = [random_text(i, 40, alphabets[lang]) for i, lang in enumerate(labels)]
    model = language.train(documents(spread, texts, lang=labels), rows_per_language=50)
    expected_by_text = {
        **{
            random_text(999, 30, alphabets[lang]).upper(): lang
            for lang in model.languages
        },
        "1 " * 400_000 + random_text(998, 30, alphabets["greek"]): "greek",
        **dict.fromkeys([None, "", "12 + 3 = \U0001f9ea"], "und"),
    }
    rows = model.predict(documents(spread, expected_by_text)).collect()
    assert model.languages == ["greek", "kana", "latin"]
    assert all(row.lang_pred == expected_by_text[row.text] for row in rows)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_duplicates_and_texts_without_letters_do_not_reduce_sample_size(spark):
    texts = [
        *(random_text(i, 5) for i in range(200)),
        *["copy"] * 20_000,
        *map(str, range(5_000)),
    ]
    sample = language._sample_training_rows(
        documents(spark, texts, lang=["rare"] * len(texts)), 20
    )
    assert sample.count() == 20


def test_models_return_default_predictions_without_training_data(spark):
    docs = documents(spark, ["some words", None], lang=pa.nulls(2, pa.string()))
    labels = spark.createDataFrame(
        [(None, 1), (0, None), (7, 1)], "doc_id bigint, toxic int"
    )
    scores = [row.score for row in toxicity.train(docs, labels).score(docs).collect()]
    assert scores == pytest.approx([0.1, 0.1])
    predictions = language.train(docs).predict(docs).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0)] * 2
