import numpy as np

from caseflow.llm import language_id, queries


def test_held_out_accuracy(spark, sf001):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = queries.document_languages(spark, sf001).collect()
    unseen = [r for r in got if r["held_out"]]
    assert len(got) == len(lang) and 100 < len(unseen) < 300
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_more_languages_than_fit_the_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    rows = [("en", "the cat"), ("en", "a dog"), ("de", "der Hund"), ("de", "die Katze"), ("fr", "le chat")]
    assert language_id.train(spark.createDataFrame(rows, "lang string, text string")).languages == ["de", "en"]


def test_a_batch_is_scored_like_its_texts():
    model = language_id.Model(["a", "b"], np.log(np.random.default_rng(1).dirichlet(np.ones(language_id.BUCKETS), 2).T), np.log([0.3, 0.7]))
    texts = [None if k % 7 == 0 else f"text {chr(97 + k % 26)} number {k}" * (k % 5) for k in range(150)]
    for text, (language, share) in zip(texts, language_id.predict(model, texts)):
        if not text:
            assert (language, share) == ("und", 0.0)
            continue
        scores = language_id.trigram_counts(text) @ model.log_share + model.log_prior
        assert language == model.languages[scores.argmax()]
        assert abs(share - 1 / np.exp(scores - scores.max()).sum()) < 1e-9


def test_odd_rows(spark, texts):
    model = language_id.train(spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze"), (None, "x"), ("fr", None)], "lang string, text string"))
    assert model.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the dog " * 100_000), (None, "die Katze"), (5, "é")]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(texts(rows), model).collect()}
    assert [got[k] for k in (1, 2, 3)] == [("und", 0.0)] * 3
    assert got[4][0] == "en" and got[None][0] == "de" and got[5][0] in ("de", "en")
    empty = language_id.train(spark.createDataFrame([], "lang string, text string"))
    assert {r["lang_pred"] for r in language_id.identify(texts(rows), empty).collect()} == {"und"}
