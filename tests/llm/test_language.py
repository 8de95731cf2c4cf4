from parcelframe.llm import language


def test_held_out_accuracy_and_calibration(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").collect()}
    rows = language.predicted_languages(spark, f"{data_root}/sf0.1").where("held_out").collect()
    assert 0.3 < len(rows) / len(truth) < 0.37
    right = [r.lang_pred == truth[r.doc_id] for r in rows]
    accuracy = sum(right) / len(right)
    print("accuracy", accuracy, "mean score", sum(r.score for r in rows) / len(rows))
    assert accuracy > 0.97
    assert abs(sum(r.score for r in rows) / len(rows) - accuracy) < 0.05
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(
        [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("", "de"), ("12 %", "en")] * 30)]
        + [(None, "the end", None)], "doc_id long, text string, lang string")
    model = language.train(docs)
    assert (model.weights == 0).mean() > 0.9
    odd = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (3, "42!", 0), (None, "the dog", 0), (5, "die Katze " * 200000, 0)],
                                "doc_id long, text string, score int")
    got = [(r.doc_id, r.lang_pred) for r in language.identify(odd, model).collect()]
    assert got == [(1, "und"), (1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "de")]
    nothing = language.train(docs.where("doc_id < 0"))
    assert {r.lang_pred for r in language.identify(odd, nothing).collect()} == {"und"}
