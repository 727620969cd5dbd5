"""Every training-data operator against a plain version of itself on small, odd tables."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomwork.llm import (
    decontamination, language_id, passage_dedup, personal_data, quality_rules, secret_scan, sentencepiece_codec,
    simhash_dedup, token_shards, url_filters,
)
from tests.llm.rows import documents, sentence

SPACES = "[\x20\x09-\x0d]+"


def words_of(text: str | None) -> list[str]:
    return [w for w in re.split(SPACES, text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_language_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(k, sentence(rng, lang, 30), lang) for k, lang in enumerate(["en", "fr"] * 100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(table.where(~language_id.held_out()))
    unseen = table.where(language_id.held_out())
    right = unseen.where(language_id.identify_languages(unseen, model)["lang"] == F.col("lang")).count()
    assert unseen.count() > 10 and right >= 0.95 * unseen.count()


def test_language_of_odd_texts(spark, docs):
    found = docs.select("doc_id", language_id.identify_languages(docs, language_id.fit_languages(docs)).alias("p")).select("doc_id", "p.*")
    answers = {r["doc_id"]: r for r in found.collect()}
    assert {k for k, r in answers.items() if r["lang"] == "und"} == {200, 201, 202, 203}
    assert all(0 <= r["score"] <= 1 for r in answers.values())
    empty = docs.limit(0)
    model = language_id.fit_languages(empty)
    assert docs.where(language_id.identify_languages(docs, model)["lang"] != "und").count() == 0


def test_codewords_differ():
    for classes in (2, 4, 7, 12):
        code = language_id.codewords(classes)
        least = min((a != b).sum() for k, a in enumerate(code) for b in code[:k])
        assert least >= (1 if classes == 2 else 3)


def simple_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_and_groups(docs, texts):
    marked = docs.select("doc_id", simhash_dedup.fingerprints(docs["text"]).alias("mark")).cache()
    marks = {r["doc_id"]: r["mark"] % (1 << 64) for r in marked.collect()}
    assert marks == {k: simple_fingerprint(t) for k, t in texts.items()}
    groups = marked.join(simhash_dedup.near_duplicate_groups(marked, "mark", "doc_id").withColumnRenamed("fingerprint", "mark"), "mark")
    component = {k: k for k in marks}
    for _ in marks:
        component = {a: min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3) for a in marks}
    assert {r["doc_id"]: r["component_id"] for r in groups.collect()} == component


def test_one_of_each_group_keeps_columns(spark, docs):
    rows = docs.unionByName(docs.where("doc_id < 5")).unionByName(docs.where("doc_id = 9").withColumn("doc_id", F.lit(None).cast("long")))
    kept = simhash_dedup.one_of_each_group(rows)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and None not in ids and not set(ids) & set(range(100, 112))
    assert simhash_dedup.one_of_each_group(docs.limit(0)).count() == 0


def test_tiles_find_the_same_groups(spark):
    rng = np.random.default_rng(4)
    seeds = rng.integers(0, 1 << 62, 40)
    near = np.unique(np.concatenate([seeds, *(seeds ^ (1 << rng.integers(0, 62, 40)) for _ in range(8))]))
    table = spark.createDataFrame([(int(v),) for v in near], "fingerprint long")
    from loomwork.operators.components import connected_components

    groups = [
        {(r["node"], r["component"]) for r in connected_components(simhash_dedup.linked_fingerprints(table, 3, tile)).collect()}
        for tile in (5, 20_000)
    ]
    assert groups[0] == groups[1] and len({c for _, c in groups[0]}) == 40


def test_url_rules(spark):
    urls = [
        None, "", "no scheme", "http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://example.com/de/", "http://b.net/fr/x#y",
        "http://b.net/fr", "http://net/es/", "http://xnet/es/", "http://com", "http://com/", "ftp://c.org?u=://x.com/", "x://é.com/ü", "http://a.b.c.example.com/en/z",
    ]
    pages = spark.createDataFrame([(k, u, "h", "r") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    for row in url_filters.judge_urls(pages, url_filters.CRAWL_RULES).collect():
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [r for r in url_filters.CRAWL_RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        best = max(fits, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
        assert tuple(row)[1:] == (host, path, best[1] and best[1] + best[2], best[0])
    assert url_filters.judge_urls(pages.limit(0), url_filters.CRAWL_RULES).count() == 0


def test_bloom_cascade_is_exact():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (60_000, 2)).astype(np.uint64)
    cascade = url_filters.BloomCascade(keys[:3000], 100)  # too small a guess makes many mistakes
    mistakes = cascade.mistakes(keys)
    cascade.add_mistakes(mistakes)
    assert len(mistakes) > 100 and len(cascade.levels) > 2
    assert np.array_equal(cascade.holds(keys), np.arange(60_000) < 3000)


def test_benchmark_leaks(spark):
    rng = random.Random(8)
    items = [sentence(rng, "en" if k % 2 else "fr", rng.randrange(3, 50)) for k in range(30)]
    near = items[7].split()
    near[0] = "changed"
    clean = [sentence(rng, "en", 200) for _ in range(20)]
    leaks = [f"{clean[k]} {item.upper()} {clean[k + 1]}" for k, item in enumerate(items[10:18])]
    rows = [*enumerate(clean), *((100 + k, t) for k, t in enumerate(leaks)), (200, " ".join(near)), (300, None), (301, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(items), (50, None), (51, ""), (None, items[0])], "item_id long, text string")
    expected = {(100 + k, 10 + k) for k in range(8)} | ({(200, 7)} if len(near) >= 15 else set())
    for block in (16_000_000, 500):
        hits = docs.select("doc_id", F.explode(decontamination.found_items(docs["text"], bench, block_chars=block)).alias("h"))
        assert {(r["doc_id"], r["h"]["item_id"]) for r in hits.collect()} == expected
    assert docs.where(F.size(decontamination.found_items(docs["text"], bench.limit(0))) > 0).count() == 0


def test_documents_shorter_than_a_benchmark_item(spark):
    item = " ".join(f"w{k}" for k in range(40))
    cut = {1: item.rsplit(" ", 1)[0], 2: item.split(" ", 7)[7], 3: item.split(" ", 8)[8], 4: "w1 w2 w3", 5: item}
    docs = spark.createDataFrame([*cut.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, "w1 w2 w3 w4 x5 x6 x7")], "item_id long, text string")
    hits = docs.select("doc_id", F.explode(decontamination.found_items(docs["text"], bench)).alias("h")).select("doc_id", "h.*")
    assert sorted(map(tuple, hits.collect())) == [(1, 7, 35 / 36, 0, 39), (2, 7, 29 / 36, 0, 33), (5, 7, 1.0, 0, 40)]


def test_pieces_equal_the_library(docs, texts, tokenizer_dir):
    model_file = os.path.join(tokenizer_dir, sentencepiece_codec.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for row in docs.select("doc_id", sentencepiece_codec.piece_codes(docs["text"], model_file).alias("c")).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["c"]["ids"], "<u4").tolist() == ids
        assert row["c"]["decoded"] == library.decode(ids)


@pytest.fixture(scope="module")
def contact_model():
    # Made-up contact data for the test.
    return personal_data.train_segment_model([
        t for k in range(60) for t in (
            f"write to jo{k}.ann@mail{k % 7}.example.com or not", f"from 10.{k}.3.{k + 9} at noon", f"call +1 (2{k + 10}) 555-01{k + 10} now",
            "paid with 4111 1111 1111 1111 again", f"in {1950 + k} it cost {k * 1234567} in all",
        )
    ])


def test_personal_data_in_long_lists(contact_model, monkeypatch):
    # Made-up phone numbers and addresses for the test.
    for entry, kind in (("(555) 123-4{:03d}", "phone"), ("joe.smith{}(at)example.com", "email")):
        entries = [entry.format(k) for k in range(200)]
        text = " or ".join(entries)
        places = [m.span() for e in entries for m in re.finditer(re.escape(e), text)]
        windows = list(personal_data.cue_windows(text))
        assert all(any(low <= a and b <= high for low, high in windows) for a, b in places)
        found = [(k, low + a, low + b) for low, high in windows for k, a, b in contact_model.entities(text[low:high])]
        assert found == [(kind, a, b) for a, b in places]
        monkeypatch.setattr(personal_data, "BLOCK_PARTS", 7)
        assert found == [(k, low + a, low + b) for low, high in windows for k, a, b in contact_model.entities(text[low:high])]


def test_training_windows_are_distinct_and_of_every_kind(spark):
    # Made-up contact data for the test: a few footers in many copies, numbers without meaning, and one match of each kind.
    rare = ["write to ann@mail.example.com", "from 10.1.3.9 at noon", "paid with 4111 1111 1111 1111", "call +1 (212) 555-0110 now"]
    rows = [*rare, *(f"order {k % 3}12345 of the year" for k in range(300)), *(f"it cost {k * 1234567} in all" for k in range(1, 100))]
    rows.append(", ".join(f"+1 212 555 {k:04d}" for k in range(100)))
    table = spark.createDataFrame([(t,) for t in rows], "text string")
    windows = personal_data.training_windows(table, count=40)
    assert len(windows) == len(set(windows)) == 40 and set(rare) <= set(windows)
    pieces = list(personal_data.training_pieces(rows[-1]))
    assert "".join(pieces) == rows[-1] and max(map(len, pieces)) <= 400
    assert sum(len(personal_data.base_spans(p)) for p in pieces) == 100


def test_personal_data_patterns_and_model(spark, docs, contact_model):
    rows = [(1, "ring (555) 123-4567 today"), (2, "mail joe.smith(at)example.com now"), (3, "a@b@c.de, 1.2.3.256 and +12 345 678 90"), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: [tuple(s) for s in r[1]] for r in table.select("doc_id", personal_data.personal_data(table["text"], contact_model)).collect()}
    assert found[1] == [("phone", 5, 19, False)] and [s[0] for s in found[2]] == ["email"]
    assert [s for s in found[3] if s[3]] == [("email", 2, 8, True), ("phone", 24, 38, True)]
    assert found[4] == found[5] == []
    assert docs.select(personal_data.personal_data(docs["text"], contact_model)).count() == docs.count()


def test_quality_measures(docs, texts):
    measured = quality_rules.text_measures(docs, "text", {"doc_id": F.col("doc_id")})
    for row in measured.collect():
        text = texts[row["doc_id"]] or ""
        words, seen, repeated = words_of(text), {}, set()
        for k in range(len(words) - 7):
            seen.setdefault(tuple(words[k : k + 8]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(q for p in places for q in range(p, p + 8))
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row["n_dup_lines"], row["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))


def test_cutoffs_spare_good_documents(spark):
    # 5,000 good documents of which 5 have symbols; another language has too few to prove anything.
    rows = [(k, "en", 100, 500, 100 if k < 5 else 0, 5, 0, 0) for k in range(5000)] + [(k, "fr", 100, 500, 0, 5, 0, 0) for k in range(50)]
    schema = "doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    measured = spark.createDataFrame(rows, schema)
    cutoffs = quality_rules.safe_cutoffs(measured, F.lit(True))
    found = {r["stratum"]: r["cutoffs"] for r in cutoffs.collect()}
    assert set(found) == {"en"} and found["en"]["symbols"] == min(quality_rules.CUTOFFS)
    assert quality_rules.judge_quality(measured, cutoffs).where("NOT kept").count() == 5


def test_token_shards_round_trip(spark, docs, texts, tokenizer_dir, tmp_path):
    tokenizer_file = os.path.join(tokenizer_dir, token_shards.TOKENIZER)
    token_shards.write_token_shards(docs, str(tmp_path / "shards"), tokenizer_file, shard_tokens=500)
    library, start = Tokenizer.from_file(tokenizer_file), 0
    rows = sorted(token_shards.read_token_shards(spark, str(tmp_path / "shards")).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for row in rows:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_token_shard_queries():
    ids = (np.random.default_rng(0).zipf(1.3, 80_000) % 49_408).astype("<u2")
    shard = token_shards.TokenShard(token_shards.pack_shard([1, None], [30_000, 50_000], ids))
    assert np.array_equal(shard.tokens(), ids) and shard.doc_ids == [1, None]
    for at in (0, 1, 32_767, 32_768, 79_999):
        token, before = int(ids[at]), int((ids[:at] == ids[at]).sum())
        assert shard.token(at) == token and shard.count(token, at) == before and shard.find(token, before) == at
    assert shard.count(60_000) == 0


def test_repeated_passages(docs, texts):
    seen: set[tuple[str, ...]] = set()
    found = {r["doc_id"]: r for r in passage_dedup.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for key in sorted(texts):
        words = words_of(texts[key])
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[key]["n_words"], found[key]["n_removed"], found[key]["kept"]) == (len(words), len(gone), kept)


def test_passages_of_rows_with_one_key(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (1, "short text"), (1, f"{long} more"), (2, long), (2, long), (None, long)]
    found = passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found if r["doc_id"] != 1) == [(0, 60, 0), (2, 60, 60), (2, 60, 60)]
    # Of the two long texts with key 1, the first keeps the passage, whichever that is.
    assert sorted(r["n_removed"] for r in found if r["doc_id"] == 1) == [0, 0, 60]
    assert passage_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").limit(0)).count() == 0


def test_language_of_a_long_text(spark):
    rng = random.Random(4)
    rows = [(k, sentence(rng, lang, 30), lang) for k, lang in enumerate(["en", "fr"] * 50)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text = sentence(rng, "fr", 2000)
    data = np.frombuffer(text.encode(), np.uint8)
    whole = model.probabilities(data, np.array([0, len(data)]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_id, "SLICE_BYTES", 100)
        assert np.allclose(model.probabilities(data, np.array([0, len(data)])), whole)
    assert whole.argmax() == model.classes.index("fr")


def test_secrets(spark, docs):
    # Made-up keys for the test.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    mixed = base64.b64encode(hashlib.sha256(b"made up too").digest()).decode()[:32]
    padded = base64.b64encode(hashlib.sha256(b"made up as well").digest()).decode()
    rows = [(1, f'é API_KEY = "{key}" x'), (2, f"see {mixed} there"), (3, "token: abc; AKIA" + "Z9" * 8), (4, None), (5, "")]
    rows += [(6, f"AWS_SECRET_ACCESS_KEY={mixed}"), (7, f"a=b; SESSION_COOKIE_VALUE=={padded} x")]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + k, t) for k, t in rows], "doc_id long, text string"))
    scanner = secret_scan.fit_secret_scanner(table)
    found = {r[0]: [tuple(s) for s in r[1]] for r in table.select("doc_id", secret_scan.secrets(table["text"], scanner)).collect()}
    assert found[1001] == [("assign", 2, 53), ("hex", 13, 53)]
    assert found[1002] == [("random", 4, 36)]
    assert found[1003] == [("access", 12, 32)]
    assert found[1006] == [("random", 22, 54)] and found[1007] == [("random", 27, 71)]
    assert not any(spans for k, spans in found.items() if k < 1000) and found[1004] == found[1005] == []
    clean = {r[0]: r[1] for r in table.select("doc_id", secret_scan.blacked_out(table["text"], scanner)).collect()}
    assert clean[1001] == 'é <secret>" x' and clean[1002] == "see <secret> there" and clean[1004] is None


def test_pipeline_keeps_texts_without_language_labels(spark, docs):
    import corpus_pipeline

    lettered = {r["doc_id"] for r in docs.collect()} - {200, 201, 202, 203}
    for label in (None, "und"):
        rows = docs.withColumn("lang", F.lit(label).cast("string"))
        assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == lettered


def test_pipeline_stages(spark, docs, tokenizer_dir, tmp_path):
    import corpus_pipeline

    item = "one two three four five six seven eight nine ten eleven twelve"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = documents(spark, [(300, f"before it {item} after it")])
    leak.write.parquet(str(tmp_path / "documents.parquet"))
    result = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not set(result) & {200, 201, 202, 203, 300, *range(100, 112)} and {0, 1, 207} <= set(result)
    assert all(r["exact"] for k, r in result.items() if k != 207)
