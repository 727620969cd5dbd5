"""Jobs whose work must grow no faster than their tables."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loomwork.operators import features as FT
from loomwork.operators import text as T
from loomwork.operators.timeseries import neighbors
from loomwork.plans import behaviour, corpus, sensors
from loomwork.sources.messages import json_shape


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().lower()


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_scores_are_summed_where_the_documents_lie(spark):
    docs = spark.createDataFrame([(1, "a b b"), (2, "b c")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "b", 1)], "item_id long, term string, qn long")
    scores = T.bm25_scores(T.words_by_id(docs, "doc_id", "text", T.whitespace_tokens), asked)
    assert "hashpartitioning(item_id" not in plan(scores)
    assert [r["doc_id"] for r in scores.orderBy("doc_id").collect()] == [1, 2]


def test_texts_are_scored_without_being_moved(spark):
    rows = [(i, f"word{i} common common") for i in range(40)] + [(90, "rare common"), (90, "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    asked = spark.createDataFrame([(7, "rare", 1), (7, "common", 2)], "item_id long, term string, qn long")
    once = docs.where("doc_id < 90")
    assert "exchange hashpartitioning" not in plan(T.bm25_scores(T.words_in_place(once, "doc_id", "text", T.whitespace_tokens), asked))
    by_id, in_place = (
        {r["doc_id"]: round(r["score"], 9) for r in T.bm25_scores(words(docs, "doc_id", "text", T.whitespace_tokens), asked).collect()}
        for words in (T.words_by_id, T.words_in_place)
    )
    assert by_id == in_place and len(in_place) == 41 and max(in_place, key=in_place.get) == 90


def test_neighbours_are_found_without_rereading_the_rest_of_a_series(spark):
    df = spark.createDataFrame([("k", 3), ("k", 1), ("k", 2)], "k string, s long").selectExpr("k", "timestamp_seconds(s) AS t", "s")
    found = neighbors(df, "k", "t", ["s"])
    assert "unboundedfollowing" not in plan(found)
    assert {r["s"]: (r["__prev"] and r["__prev"]["s"], r["__next"] and r["__next"]["s"]) for r in found.collect()} == {1: (None, 2), 2: (1, 3), 3: (2, None)}


def test_gaps_of_a_sensor_are_found_without_rereading_its_readings(spark, tmp_path):
    rows = [("s", 0), ("s", 3600), ("s", 7201), ("s", 200_000)]
    readings = spark.createDataFrame(rows, "id string, s long").selectExpr("id", "timestamp_seconds(s) AS timestamp")
    readings.write.parquet(f"{tmp_path}/sensor_readings.parquet")
    gaps = sensors.sensor_gaps(spark, str(tmp_path))
    assert "unboundedfollowing" not in plan(gaps)
    assert sorted(round(r["gap_minutes"], 3) for r in gaps.collect()) == [60.017, 3213.317]


def test_languages_are_scored_in_one_row_per_document(spark, tmp_path):
    rows = [(1, "the cat", "en"), (2, "die katze", "de"), (3, "the die the", None), (4, None, "en")]
    found = corpus.detect_language(spark, write(spark, tmp_path, documents=(rows, "doc_id long, text string, lang string")))
    assert not re.search(r"hashpartitioning\(doc_id#\d+l?, lang#", plan(found))
    assert {r["doc_id"]: r["predicted_lang"] for r in found.collect()} == {1: "en", 2: "de", 3: "en", 4: None}


def test_terms_are_counted_where_the_documents_lie(spark):
    docs = spark.createDataFrame([(1, "a b b"), (1, "b"), (2, None)], "doc_id long, text string")
    counts = T.term_counts(docs, "doc_id", "text")
    assert plan(counts).count("exchange hashpartitioning") == 1 and "hashpartitioning(doc_id#" in plan(counts)
    assert "term#" not in plan(counts).split("exchange hashpartitioning(")[1].split(")")[0]
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 3)]


def test_a_task_holds_the_terms_of_one_document_at_a_time(spark):
    rows = [(1, "b a B c b"), (1, "a"), (2, None), (3, ""), (4, "?! 12"), (None, "a"), (None, "a d"), (5, "a")]
    counts = T.term_counts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    assert not re.search(r"keys=\[[^]]*term#", plan(counts))
    assert counts.dtypes == [("doc_id", "bigint"), ("term", "string"), ("term_count", "bigint")]
    found = sorted(map(tuple, counts.collect()), key=str)
    assert found == [(1, "a", 2), (1, "b", 3), (1, "c", 1), (5, "a", 1), (None, "a", 2), (None, "d", 1)]


def test_similarities_are_found_without_sorting_terms_or_sums(spark, tmp_path):
    docs = [(1, "red chair red"), (2, "blue chair"), (3, None), (4, "lamp"), (4, "blue"), (None, "red chair")]
    asked = [(7, "red chair"), (8, "blue"), (9, "nothing here"), (10, None)]
    folder = write(spark, tmp_path, documents=(docs, "doc_id long, text string"), benchmark=(asked, "item_id long, text string"))
    ranked = corpus.tfidf_ranking(spark, folder, 5)
    assert {"term", "doc_id"} <= set(re.findall(r"shuffledhashjoin \[(\w+)#", plan(ranked)))
    found = sorted(map(tuple, ranked.select("item_id", "rank", "doc_id").collect()))
    assert found == [(7, 1, 1), (7, 2, 2), (8, 1, 2), (8, 2, 4)]
    idf = {term: np.log(7 / (1 + df)) + 1 for term, df in {"red": 2, "chair": 3, "blue": 2, "lamp": 1}.items()}
    best = ranked.where("item_id = 7 AND rank = 1").first()["similarity"]
    dot, lengths = 2 * idf["red"] ** 2 + idf["chair"] ** 2, np.hypot(2 * idf["red"], idf["chair"]) * np.hypot(idf["red"], idf["chair"])
    assert abs(best - dot / lengths) < 1e-9


def test_word_pairs_are_counted_where_the_documents_lie(spark, tmp_path):
    rows = [(1, "a b a b"), (2, "b a")]
    found = corpus.corpus_ngrams(spark, write(spark, tmp_path, documents=(rows, "doc_id long, text string")))
    assert not re.search(r"hashpartitioning\(doc_id#\d+l?, ngram#", plan(found))
    assert sorted(map(tuple, found.collect())) == [("a b", 2, 1), ("b a", 2, 2)]


def test_donors_far_away_are_not_compared(spark):
    rng = np.random.default_rng(8)
    rows = [(*map(float, p), float(i)) for i, p in enumerate(np.round(rng.uniform(0, 40, (3000, 2))))]
    asked = [(i, *map(float, p)) for i, p in enumerate(rng.integers(-5, 45, (60, 2)))]
    donors, targets = spark.createDataFrame(rows, "a double, b double, y double"), spark.createDataFrame(asked, "__tid long, a double, b double")
    filled = FT.knn_impute_mean(targets, donors, ["a", "b"], "y", box_size=50)
    assert "cogroup" in plan(filled)
    x = np.array(rows)
    for tid, imputed, count in filled.collect():
        d = np.sqrt(((x[:, :2] - asked[tid][1:]) ** 2).sum(axis=1))
        near = x[d <= np.sort(d)[4], 2]
        assert count == len(near) and abs(imputed - near.mean()) < 1e-9
    assert filled.count() == 60
    boxes = [{"__box": i, "size": 9, "low": [10.0 * i], "high": [10.0 * i + 9]} for i in range(100)]
    assert list(FT._near_boxes(boxes, 5).func(pd.Series([[505.0]]))[0]) == [50, 51]


def test_a_payload_is_parsed_once_for_all_its_fields(spark):
    rows = [('{"b": 1, "a": null, "c": {"d": []}, "B": "x", "e": [1], "f": true, "g": 1.5}',), ("[1]",), ("{",), (None,)]
    found = spark.createDataFrame(rows, "t string").select(json_shape(F.col("t")).alias("shape"))
    assert found._jdf.queryExecution().analyzed().toString().count("from_json(") == 1
    assert [r["shape"] for r in found.collect()] == ["B:string,a:null,b:number,c:object,e:array,f:boolean,g:number", *["invalid"] * 3]


def test_queries_go_to_the_documents_they_search(spark, tmp_path):
    docs = [(1, "red green blue"), (2, "Blue red"), (3, None), (None, "red blue grey")]
    asked = [(7, "red, blue"), (8, "blue grey"), (9, "red black"), (10, "12"), (None, "red")]
    for folder, more, expected in (("once", [], []), ("again", [(1, "grey")], [(8, 1, 2)])):
        tables = {"documents": (docs + more, "doc_id long, text string"), "benchmark": (asked, "item_id long, text string")}
        found = corpus.keyword_search(spark, write(spark, tmp_path / folder, **tables))
        assert more or "hashpartitioning(doc_id#" not in plan(found)
        assert sorted(map(tuple, found.collect())) == [(7, 1, 2), (7, 2, 2), *expected]


def test_pages_are_cleaned_without_python(spark, tmp_path):
    html = "<title>A &amp;lt; B</title><p>&#x1F600;&#65;&#65279;&#x110000;&nbsp;&copy; &#0039;&&quot;</p>"
    pages = [(1, "http://Example.com/a", html), (2, None, None)]
    found = corpus.pages_to_documents(spark, write(spark, tmp_path, pages=(pages, "page_id long, url string, html string")))
    assert "python" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {
        (1, "http://Example.com/a", "example.com", "A &lt; B", "A &lt; B \U0001f600A\ufeff&#x110000; &copy; '&\""), (2, None, None, None, None)
    }


def test_attribution_decodes_each_event_once(spark, monkeypatch):
    decoded = spark.sparkContext.accumulator(0)

    def count(name):
        decoded.add(1)
        return name

    # Made-up events of one user, and one without a user.
    rows = [("u", 1, "ad", "view", None), ("u", 2, "mail", "finalize", 8.0), ("u", 3, "ad", "view", None), (None, 4, "web", "finalize", 5.0)]
    events = spark.createDataFrame(rows, "user_id string, event_timestamp long, traffic_source string, event_name string, usd double")
    events = events.select("*", F.struct(F.col("usd").alias("purchase_revenue_in_usd")).alias("ecommerce"))
    monkeypatch.setattr(behaviour, "clicks", lambda *_: events.withColumn("event_name", F.udf(count)("event_name")))
    found = {tuple(r) for r in behaviour.channel_attribution(spark, "").collect()}
    assert found == {("ad", 8.0, 0.0, 4.0), ("mail", 0.0, 8.0, 4.0)} and decoded.value == len(rows)
