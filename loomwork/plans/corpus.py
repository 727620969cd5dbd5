"""Text corpus jobs over ``documents``, ``benchmark`` passages, ``pages`` and ``conversations``.

Tokens, unless a job says otherwise, are the maximal runs of Unicode letters
of the lower-cased text.  Benchmark passages serve as search queries.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwork.operators import text as T
from loomwork.functions.udfs import vectorized
from loomwork.sources.tables import table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's lower-case letter tokens with 0-based positions."""
    return T.tokens(documents(spark, data_dir), "doc_id", "text")


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of words: each term's count per document and in the whole corpus."""
    counts = T.term_counts(documents(spark, data_dir), "doc_id", "text")
    corpus = counts.groupBy("term").agg(F.sum("term_count").alias("corpus_count"))
    return counts.join(corpus, "term").select("doc_id", "term", "term_count", "corpus_count")


def corpus_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs of the corpus with occurrence and document counts.

    Pairs are counted per document first, so the corpus-level aggregate
    receives one row per (document, pair).  For that, texts are moved rather
    than their pairs, which take several times the room.
    """
    tok = documents(spark, data_dir).select("doc_id", "text").repartition("doc_id").select("doc_id", T.token_array(F.col("text")).alias("tok"))
    d = tok.select("doc_id", F.explode(T.bigrams(F.col("tok"))).alias("ngram"))
    per_doc = d.groupBy("doc_id", "ngram").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("ngram").agg(F.sum("n").alias("ngram_count"), F.count(F.lit(1)).alias("doc_count"))


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed, L2-normalized TF-IDF weight of each document's terms."""
    docs = documents(spark, data_dir)
    n = docs.count()
    counts = T.term_counts(docs, "doc_id", "text", T.WORD_RUN)
    return T.tfidf(counts, "doc_id", n)


def corpus_collocations(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Word pairs occurring at least ``min_count`` times, by pointwise mutual information."""
    docs = documents(spark, data_dir).select("doc_id", T.token_array(F.col("text")).alias("tok"))
    words = docs.select(F.explode("tok").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    total = words.agg(F.sum("c")).first()[0] or 0
    pairs = docs.select(F.explode(T.pair_array(F.col("tok"))).alias("p")).groupBy(
        F.col("p.first").alias("first"), F.col("p.second").alias("second")
    ).agg(F.count(F.lit(1)).alias("pair_count")).filter(F.col("pair_count") >= min_count)
    ca = words.select(F.col("w").alias("first"), F.col("c").alias("ca"))
    cb = words.select(F.col("w").alias("second"), F.col("c").alias("cb"))
    j = pairs.join(ca, "first").join(cb, "second")
    return j.select("first", "second", "pair_count",
                    F.log2(F.col("pair_count") * F.lit(float(total)) / (F.col("ca") * F.col("cb"))).alias("pmi"))


def corpus_concordance(spark: SparkSession, data_dir: str, term: str = "and", width: int = 5) -> DataFrame:
    """Every occurrence of ``term`` with ``width`` tokens of context on each side.

    Contexts are sliced from the document's token array inside one
    projection, so a long document is never copied per occurrence.
    """
    docs = documents(spark, data_dir).select("doc_id", T.token_array(F.col("text")).alias("tok"))
    target = term.lower()
    hits = F.filter(F.sequence(F.lit(0), F.size("tok") - 1), lambda i: F.element_at("tok", i + 1) == target)
    hits = F.when(F.size("tok") > 0, hits).otherwise(F.array().cast("array<int>"))

    def context(i):
        lo = F.greatest(i - width, F.lit(0))
        left = F.array_join(F.slice("tok", lo + 1, i - lo), " ")
        right = F.array_join(F.slice("tok", i + 2, F.least(F.lit(width), F.size("tok") - 1 - i)), " ")
        return F.struct(i.alias("position"), left.alias("left_context"), right.alias("right_context"))

    x = docs.select("doc_id", F.explode(F.transform(hits, context)).alias("h"))
    return x.select("doc_id", F.col("h.position").cast("int").alias("position"), "h.left_context", "h.right_context")


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, sentences, punctuation, capital ratio, URL and email flags."""
    t = F.col("text")

    def count(pattern: str):
        return F.coalesce(F.regexp_count(t, F.lit(pattern)), F.lit(0)).cast("bigint")

    letters = F.regexp_count(t, F.lit(r"\p{L}"))
    return documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.length(t), F.lit(0)).cast("bigint").alias("n_chars"),
        count(r"(?U)\S+").alias("n_words"),
        count(r"[.!?]+").alias("n_sentences"),
        count(r"\p{P}").alias("n_punct"),
        F.when(letters > 0, F.regexp_count(t, F.lit(r"\p{Lu}")) / letters).alias("upper_ratio"),
        F.coalesce(t.contains("http://") | t.contains("https://") | t.contains("www."), F.lit(False)).alias("has_url"),
        F.coalesce(t.rlike(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"), F.lit(False)).alias("has_email"),
    )


# --------------------------------------------------------------------------
# Chunking


def chunk_chars(spark: SparkSession, data_dir: str, size: int = 500, overlap: int = 50) -> DataFrame:
    """Overlapping character windows with 0-based offsets; the short tail is kept."""
    d = documents(spark, data_dir)
    x = d.select("doc_id", "text", F.posexplode(T.chunk_starts(F.coalesce(F.length("text"), F.lit(0)), size, overlap))
                 .alias("chunk_index", "char_start"))
    piece = F.substring("text", F.col("char_start") + 1, size)
    return x.select("doc_id", F.col("chunk_index").cast("int"), F.col("char_start").cast("int"),
                    (F.col("char_start") + F.length(piece)).cast("int").alias("char_end"), piece.alias("text"))


#: Characters that Unicode counts as white space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def token_windows(text: str | None, size: int, overlap: int) -> list[dict]:
    """Windows of ``size`` tokens, each beginning ``size - overlap`` tokens after the one before."""
    spans = [m.span() for m in re.finditer(f"[^{WHITE_SPACE}]+", text or "")]
    windows = (spans[k : k + size] for k in range(0, len(spans), size - overlap))
    return [
        {"chunk_index": k, "token_count": len(w), "char_start": w[0][0], "char_end": w[-1][1], "text": text[w[0][0] : w[-1][1]]}
        for k, w in enumerate(windows)
    ]


def chunk_tokens(spark: SparkSession, data_dir: str, size: int = 512, overlap: int = 64) -> DataFrame:
    """Overlapping windows of tokens, with their place in the text; the short tail is kept."""
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    cut = vectorized(
        lambda texts: texts.map(lambda t: token_windows(t, size, overlap)),
        "array<struct<chunk_index:int,token_count:int,char_start:int,char_end:int,text:string>>",
    )
    return documents(spark, data_dir).select("doc_id", F.inline(cut("text")))


# Sentence boundary: after '.', '!' or '?' where white space and an upper-case letter follow.
_BOUNDARY = r"(?U)(?<=[.!?])(\s+)(?=\p{Lu})"
_CUT = "\u0000"


def chunk_sentences(spark: SparkSession, data_dir: str, size: int = 5, overlap: int = 1) -> DataFrame:
    """Groups of ``size`` sentences overlapping by ``overlap``, with true character offsets.

    The boundary white space stays attached to the sentence before it, so
    piece lengths add up to offsets; repeated sentences keep their own.
    """
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    step = size - overlap
    d = documents(spark, data_dir).filter(F.col("text").isNotNull())
    marked = F.regexp_replace(F.regexp_replace("text", _CUT, " "), _BOUNDARY, "$1" + _CUT)
    pieces = d.select("doc_id", F.posexplode(F.split(marked, _CUT)).alias("pos", "piece"))
    w = Window.partitionBy("doc_id").orderBy("pos")
    pieces = pieces.withColumn(
        "start", F.coalesce(F.sum(F.length("piece")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    stripped = F.regexp_replace("piece", r"(?U)^\s+|\s+$", "")
    lead = F.length("piece") - F.length(F.regexp_replace("piece", r"(?U)^\s+", ""))
    sent = pieces.select("doc_id", "pos", stripped.alias("s"), (F.col("start") + lead).alias("s_start")).filter(
        F.length("s") > 0
    )
    sent = sent.withColumn("j", F.row_number().over(Window.partitionBy("doc_id").orderBy("pos")) - 1)
    sent = sent.withColumn("s_end", F.col("s_start") + F.length("s"))
    first = F.floor(F.col("j") / step)
    member = F.array(first, F.when((F.col("j") % step < overlap) & (F.col("j") >= step), first - 1))
    m = sent.select("doc_id", "j", "s", "s_start", "s_end", F.explode(F.filter(member, lambda c: c.isNotNull()))
                    .alias("chunk_index"))
    m = m.filter(F.col("j") < F.col("chunk_index") * step + size)
    out = m.groupBy("doc_id", "chunk_index").agg(
        F.min("s_start").alias("char_start"), F.max("s_end").alias("char_end"),
        F.array_sort(F.collect_list(F.struct("j", "s"))).alias("parts"),
    )
    return out.select("doc_id", F.col("chunk_index").cast("int"), F.col("char_start").cast("int"),
                      F.col("char_end").cast("int"), F.array_join(F.transform("parts", lambda p: p["s"]), " ").alias("text"))


CHUNK_SCHEMA = "array<struct<chunk_index:int,char_start:int,char_end:int,text:string>>"


def _pack_paragraphs(text: str | None, size: int, overlap: int) -> list[dict]:
    """Greedy packing of paragraphs into chunks of about ``size`` characters.

    A chunk is closed when the next paragraph would exceed the size; the
    next chunk starts with the trailing whole paragraphs of the previous one
    that fit in ``overlap`` characters.
    """
    if not text:
        return []
    paras = [(m.start(), m.end()) for m in re.finditer(r"\S(?:.*?\S)?(?=\n\s*\n|\s*$)", text, flags=re.S)]
    chunks, cur = [], []
    for p in paras:
        length = (cur and p[1] - cur[0][0]) or (p[1] - p[0])
        if cur and length > size:
            chunks.append(cur)
            keep, used = [], 0
            for q in reversed(cur):
                if used + (q[1] - q[0]) > overlap:
                    break
                keep.insert(0, q)
                used += q[1] - q[0]
            cur = keep
        cur = cur + [p]
    if cur:
        chunks.append(cur)
    return [{"chunk_index": i, "char_start": c[0][0], "char_end": c[-1][1], "text": text[c[0][0]:c[-1][1]]}
            for i, c in enumerate(chunks)]


def _split_recursive(text: str, lo: int, hi: int, size: int, seps: list[str]) -> list[tuple[int, int]]:
    """Spans of text[lo:hi] no longer than ``size``, split at the coarsest separator that helps."""
    if hi - lo <= size:
        return [(lo, hi)] if text[lo:hi].strip() else []
    for sep in seps:
        pattern = {"para": r"\n\s*\n", "line": r"\n", "sentence": r"(?<=[.!?])\s+", "word": r"\s+"}[sep]
        cuts = [m.end() for m in re.finditer(pattern, text[lo:hi])]
        if not cuts:
            continue
        spans, start = [], lo
        for c in cuts + [hi - lo]:
            end = lo + c
            if end > start:
                spans.extend(_split_recursive(text, start, end, size, seps[seps.index(sep) + 1:]))
            start = end
        return spans
    return [(s, min(s + size, hi)) for s in range(lo, hi, size)]


def _recursive_chunks(text: str | None, size: int, overlap: int) -> list[dict]:
    """Split by paragraph, line, sentence, word, then character; merge pieces up
    to ``size`` characters, each chunk starting up to ``overlap`` characters
    before the previous chunk's end."""
    if not text:
        return []
    pieces = _split_recursive(text, 0, len(text), size, ["para", "line", "sentence", "word"])
    out, cur = [], None
    for s, e in pieces:
        if cur is None:
            cur = [s, e]
        elif e - cur[0] <= size:
            cur[1] = e
        else:
            out.append(tuple(cur))
            start = max(s - overlap, cur[0] + 1, e - size)
            cur = [start, e]
    if cur:
        out.append(tuple(cur))
    return [{"chunk_index": i, "char_start": s, "char_end": e, "text": text[s:e]} for i, (s, e) in enumerate(out)]


def _chunk_udf(fn, size: int, overlap: int):
    def chunk(texts: pd.Series) -> pd.Series:
        return texts.apply(lambda t: fn(t, size, overlap))

    return vectorized(chunk, CHUNK_SCHEMA)


def _explode_chunks(df: DataFrame, chunks) -> DataFrame:
    x = df.select("doc_id", F.explode(chunks).alias("c"))
    return x.select("doc_id", "c.chunk_index", "c.char_start", "c.char_end", "c.text")


def chunk_paragraphs(spark: SparkSession, data_dir: str, size: int = 1000, overlap: int = 100) -> DataFrame:
    """Paragraphs packed greedily into chunks of about ``size`` characters,
    overlapping by whole paragraphs.  Per-document packing runs in Arrow
    batches; documents are spread over tasks by Spark."""
    d = documents(spark, data_dir)
    return _explode_chunks(d, _chunk_udf(_pack_paragraphs, size, overlap)(F.col("text")))


def chunk_recursive(spark: SparkSession, data_dir: str, size: int = 2000, overlap: int = 200) -> DataFrame:
    """Chunks of at most ``size`` characters cut at the coarsest separator that fits."""
    if overlap >= size:
        raise ValueError("overlap must be smaller than the chunk size")
    d = documents(spark, data_dir)
    return _explode_chunks(d, _chunk_udf(_recursive_chunks, size, overlap)(F.col("text")))


# --------------------------------------------------------------------------
# Language, search and ranking


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely language per document from add-one smoothed term profiles.

    score(d, L) = sum_t n(t, d) ln(c(t, L) + 1) - |d| ln(C(L) + V).  The first
    sum joins the document's term counts with the profiles, one row per term
    for all languages together.
    """
    docs = documents(spark, data_dir)
    counts = T.term_counts(docs, "doc_id", "text")
    seen = docs.select("lang", F.explode(T.token_array(F.col("text"))).alias("term")).groupBy("lang", "term").agg(
        F.count(F.lit(1)).alias("c")
    )
    totals = seen.groupBy("lang").agg(F.sum("c").alias("C")).where("lang IS NOT NULL").orderBy("lang").collect()
    vocab = seen.select("term").distinct().count()
    # One row per term, with a column for each language.
    profile = seen.groupBy("term").agg(*(
        F.log(F.coalesce(F.sum(F.when(F.col("lang") == r["lang"], F.col("c"))), F.lit(0)) + 1).alias(f"l{i}") for i, r in enumerate(totals)
    ), F.sum("c").alias("uses"))
    n = F.col("term_count")
    sums = counts.join(profile, "term").groupBy("doc_id").agg(
        F.sum(n).alias("n"), *(F.sum(n * F.col(f"l{i}")).alias(f"s{i}") for i in range(len(totals)))
    )
    scores = [
        F.struct((F.col("n") * F.log(F.lit(float(r["C"] + vocab))) - F.col(f"s{i}")).alias("cost"), F.lit(r["lang"]).alias("lang"))
        for i, r in enumerate(totals)
    ]
    best = sums.select("doc_id", (F.array_min(F.array(*scores))["lang"] if scores else F.lit(None).cast("string")).alias("predicted_lang"))
    out = docs.select("doc_id", "lang").join(best, "doc_id", "left")
    return out.select("doc_id", "lang", "predicted_lang", (F.col("predicted_lang") == F.col("lang")).alias("correct"))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents containing every distinct term of each benchmark passage.

    Candidates are the documents with a query's rarest term, so common words never fan out
    into all their documents.  The queries go to the documents, which are checked where they lie.
    """
    docs = T.words_in_place(documents(spark, data_dir), "doc_id", "text").where("doc_id IS NOT NULL").select(
        "doc_id", F.array_distinct("words").alias("words")
    )
    q = table(spark, data_dir, "benchmark").where("item_id IS NOT NULL").select(
        "item_id", F.explode(F.array_distinct(T.token_array(F.col("text")))).alias("term")
    )
    dfreq = docs.select(F.explode("words").alias("term")).join(F.broadcast(q.select("term").distinct()), "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    rated = q.join(dfreq, "term", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    queries = rated.groupBy("item_id").agg(
        F.min_by("term", F.struct("df", "term")).alias("term"), F.collect_set("term").alias("terms"), F.count(F.lit(1)).alias("query_terms")
    )
    cand = docs.select("doc_id", "words", F.explode("words").alias("term")).join(F.broadcast(queries), "term")
    return cand.where(F.size(F.array_except("terms", "words")) == 0).select("item_id", "doc_id", "query_terms")


def bm25_ranking(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents per benchmark query.

    Documents sharing no term score 0; when fewer than k documents match,
    the smallest doc ids fill the ranking with score 0.
    """
    docs, asked = documents(spark, data_dir), table(spark, data_dir, "benchmark")
    queries = asked.select("item_id", F.explode(T.whitespace_tokens(F.col("text"))).alias("term")).groupBy(
        "item_id", "term"
    ).agg(F.count(F.lit(1)).alias("qn"))
    scores = T.bm25_scores(T.words_in_place(docs, "doc_id", "text", T.whitespace_tokens), queries, k=k)
    matching = T.top_k(scores, "item_id", "score", "doc_id", k).drop("rank")
    fill_ids = [r[0] for r in docs.select("doc_id").orderBy("doc_id").limit(k).collect()]
    filler = asked.select("item_id", F.explode(F.array(*[F.lit(i) for i in fill_ids]).cast("array<bigint>"))
                          .alias("doc_id"), F.lit(0.0).alias("score"))
    allc = matching.unionByName(filler).groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = T.top_k(allc, "item_id", "score", "doc_id", k)
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def bm25_search(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """The four best documents for each benchmark passage by Okapi BM25."""
    return bm25_ranking(spark, data_dir, k)


def tfidf_ranking(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """(item_id, rank, doc_id, similarity): cosine of query and document TF-IDF vectors."""
    docs = documents(spark, data_dir)
    n = docs.count()
    counts = T.term_counts(docs, "doc_id", "text", T.WORD_RUN)
    q = T.term_counts(table(spark, data_dir, "benchmark"), "item_id", "text", T.WORD_RUN)
    found = counts.join(F.broadcast(q.select("term").distinct()), "term")
    dfreq = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    qi = q.join(dfreq, "term", "left").withColumn(
        "raw", F.col("term_count") * (F.log((1.0 + n) / (1.0 + F.coalesce("df", F.lit(0)))) + 1.0)
    )
    qnorm = qi.groupBy("item_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("qn"))
    weight = F.col("raw") / F.col("qn") * F.col("raw") / F.col("term_count")
    qw = qi.join(qnorm, "item_id").select("item_id", "term", weight.alias("qw"))
    # Only the documents' lengths take all of their terms; the sums take those that are asked for.
    sums = found.join(F.broadcast(qw), "term").groupBy("doc_id", "item_id").agg(F.sum(F.col("qw") * F.col("term_count")).alias("dot"))
    # A document has one length but a sum for every query, so the lengths are hashed and the sums not sorted.
    norms = T.tfidf_norms(counts, "doc_id", n).hint("shuffle_hash")
    sims = sums.join(norms, "doc_id").select("item_id", "doc_id", (F.col("dot") / F.col("norm")).alias("sim"))
    ranked = T.top_k(sims.filter(F.col("sim") > 0), "item_id", "sim", "doc_id", k)
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", F.col("sim").alias("similarity"))


def fuse_rankings(spark: SparkSession, data_dir: str, k: int = 4, depth: int = 20,
                  w_bm25: float = 0.4, w_tfidf: float = 0.6) -> DataFrame:
    """Weighted reciprocal rank fusion of the BM25 and TF-IDF rankings (constant 60)."""
    a = bm25_ranking(spark, data_dir, depth).select("item_id", "doc_id", (w_bm25 / (60 + F.col("rank"))).alias("f"))
    b = tfidf_ranking(spark, data_dir, depth).select("item_id", "doc_id", (w_tfidf / (60 + F.col("rank"))).alias("f"))
    fused = a.unionByName(b).groupBy("item_id", "doc_id").agg(F.sum("f").alias("fused"))
    ranked = T.top_k(fused, "item_id", "fused", "doc_id", k)
    return ranked.select("item_id", F.col("rank").cast("int"), "doc_id", "fused")


def assemble_context(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Each query's best documents joined by blank lines, with their sources and ids."""
    hits = documents(spark, data_dir).select("doc_id", "text", "source").join(
        F.broadcast(bm25_ranking(spark, data_dir, k)), "doc_id"
    )
    g = hits.groupBy("item_id").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id", "text", "source"))).alias("h"))
    return g.select(
        "item_id",
        F.array_join(F.transform("h", lambda x: F.coalesce(x["text"], F.lit(""))), "\n\n").alias("context"),
        F.transform("h", lambda x: x["source"]).alias("sources"),
        F.transform("h", lambda x: x["doc_id"]).alias("doc_ids"),
    )


# --------------------------------------------------------------------------
# Web pages and conversations

_ENTITY = "&(amp|lt|gt|quot|#39|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);"
#: Table cells hold numbers and names as typed; only these are decoded there.
_CELL_ENTITY = re.compile(r"&(amp|lt|gt|quot|#39|nbsp);")
_NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "#39": "'", "nbsp": " "}


def _character(name):
    """The character that a reference's ``name`` stands for; NULL if there is none."""
    # Longer numbers are beyond the last character.
    hexadecimal = F.regexp_extract(name, "^#[xX]0*([0-9a-fA-F]{1,6})$", 1)
    decimal = F.regexp_extract(name, "^#0*([0-9]{1,7})$", 1)
    code = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("long")
    # UTF-32 with its byte order mark, without which a reference to that mark would be lost.
    character = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))), "UTF-32")
    named = F.create_map(*(F.lit(x) for pair in _NAMED.items() for x in pair))
    numbered = F.when(code.between(0xD800, 0xDFFF), "\ufffd").when(code <= 0x10FFFF, character)
    return F.coalesce(F.try_element_at(named, name), numbered)


def decode_entities(c):
    """Decode &amp; &lt; &gt; &quot; &#39; &nbsp; (as a space) and numeric references in one pass."""

    def decoded(piece):
        name = F.regexp_extract(piece, f"^{_ENTITY}", 1)
        return F.when(name != "", F.concat(_character(name), F.substr(piece, F.length(name) + 3)))

    # Every piece but the first begins with a reference.
    pieces = F.split(c, f"(?={_ENTITY})")
    return F.array_join(F.transform(pieces, lambda piece: F.coalesce(decoded(piece), piece)), "")


def _clean_html(c):
    no_script = F.regexp_replace(c, r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    no_comments = F.regexp_replace(no_script, r"(?s)<!--.*?-->", " ")
    no_tags = F.regexp_replace(no_comments, r"(?s)<[^>]*>", " ")
    decoded = decode_entities(no_tags)
    return F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))


def pages_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored web pages as a plain-text corpus with title, host and source URL."""
    p = table(spark, data_dir, "pages")
    title_html = F.regexp_extract("html", r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1)
    has_title = F.col("html").rlike(r"(?is)<title\b[^>]*>.*?</title\s*>")
    return p.select(
        "page_id", "url", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        F.when(has_title, _clean_html(title_html)).alias("title"), _clean_html(F.col("html")).alias("text"),
    )


class _TableCells(HTMLParser):
    """Collects (table, row, column, text) of top-level tables; nested tables stay inside their cell."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.cells, self.depth, self.table, self.row, self.col = [], 0, -1, -1, -1
        self.buf = None

    def handle_starttag(self, tag, attrs):
        tag = tag.lower()
        if tag == "table":
            self.depth += 1
            if self.depth == 1:
                self.table += 1
                self.row = -1
        elif self.depth == 1 and tag == "tr":
            self.row += 1
            self.col = -1
        elif self.depth == 1 and tag in ("td", "th"):
            self._close()
            self.col += 1
            self.buf = []

    def handle_endtag(self, tag):
        tag = tag.lower()
        if tag == "table":
            if self.depth == 1:
                self._close()
            self.depth = max(self.depth - 1, 0)
        elif self.depth == 1 and tag in ("td", "th", "tr"):
            self._close()

    def handle_data(self, data):
        if self.buf is not None:
            self.buf.append(data)

    def handle_entityref(self, name):
        self.handle_data(f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")

    def _close(self):
        if self.buf is not None:
            text = _CELL_ENTITY.sub(lambda m: _NAMED[m.group(1)], "".join(self.buf))
            self.cells.append((self.table, max(self.row, 0), self.col, " ".join(text.split())))
            self.buf = None


CELL_SCHEMA = "array<struct<table_index:int,row_index:int,col_index:int,cell_text:string>>"


def _cells_series(s: pd.Series) -> pd.Series:
    def cells(h):
        if not h:
            return []
        parser = _TableCells()
        parser.feed(h)
        parser.close()
        parser._close()
        return [{"table_index": t, "row_index": r, "col_index": c, "cell_text": x} for t, r, c, x in parser.cells]

    return s.map(cells)


def html_table_cells(c):
    """Cells of the top-level HTML tables of a page, as an array of structs."""
    return vectorized(_cells_series, CELL_SCHEMA)(c)


def pages_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every HTML table cell across the pages as (page, table, row, column, text)."""
    p = table(spark, data_dir, "pages").filter(F.col("html").rlike(r"(?i)<table\b"))
    x = p.select("page_id", F.explode(html_table_cells(F.col("html"))).alias("c"))
    return x.select("page_id", "c.table_index", "c.row_index", "c.col_index", "c.cell_text")


def trim_conversations(spark: SparkSession, data_dir: str, budget: int = 2000) -> DataFrame:
    """Each conversation trimmed to a token budget: the system turn plus the
    latest whole turns, starting on a user turn.  Windows run per conversation."""
    c = table(spark, data_dir, "conversations").withColumn(
        "tokens", F.coalesce(F.regexp_count("text", F.lit(r"(?U)\S+")), F.lit(0)).cast("int")
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "text")
    c = c.withColumn("rn", F.row_number().over(order))
    c = c.withColumn("is_system", (F.col("rn") == 1) & (F.col("role") == "system"))
    sys_tokens = F.sum(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(Window.partitionBy("conv_id"))
    back = Window.partitionBy("conv_id").orderBy(F.col("rn").desc()).rowsBetween(Window.unboundedPreceding, 0)
    from_end = F.sum(F.when(~F.col("is_system"), F.col("tokens")).otherwise(0)).over(back)
    c = c.withColumn("fits", ~F.col("is_system") & (sys_tokens + from_end <= budget))
    c = c.withColumn("first_user", F.min(F.when(F.col("fits") & (F.col("role") == "user"), F.col("rn")))
                     .over(Window.partitionBy("conv_id")))
    kept = c.filter(F.col("is_system")
                    | (F.col("fits") & F.col("first_user").isNotNull() & (F.col("rn") >= F.col("first_user"))))
    return kept.select("conv_id", "turn", "role", "text", "tokens")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_TOK = "regexp_extract_all(lower(coalesce(text, '')), '\\p{L}+')"

CORPUS_TOKENS_SQL = f"""
SELECT doc_id, CAST(i - 1 AS INTEGER) AS position, t[i] AS token
FROM (SELECT doc_id, {_TOK} AS t FROM documents), generate_series(1, len(t)) g(i)
"""

CORPUS_TERM_COUNTS_SQL = f"""
WITH x AS (SELECT doc_id, unnest({_TOK}) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS term_count FROM x GROUP BY ALL)
SELECT doc_id, term, term_count, sum(term_count) OVER (PARTITION BY term) AS corpus_count FROM c
"""

CORPUS_NGRAMS_SQL = f"""
WITH t AS (SELECT doc_id, {_TOK} AS tok FROM documents),
p AS (SELECT doc_id, tok[i] || ' ' || tok[i + 1] AS ngram FROM t, generate_series(1, len(tok) - 1) g(i))
SELECT ngram, count(*) AS ngram_count, count(DISTINCT doc_id) AS doc_count FROM p GROUP BY ngram
"""

CORPUS_TFIDF_SQL = """
WITH n AS (SELECT count(*) AS n FROM documents),
x AS (SELECT doc_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{Nd}_]{2,}')) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS tc FROM x GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
r AS (SELECT c.doc_id, c.term, c.tc * (ln((1 + n.n) / (1 + d.df)) + 1) AS raw FROM c JOIN d USING (term), n)
SELECT doc_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM r
"""

CORPUS_COLLOCATIONS_SQL = f"""
WITH t AS (SELECT doc_id, {_TOK} AS tok FROM documents),
w AS (SELECT unnest(tok) AS w FROM t),
c AS (SELECT w, count(*) AS c FROM w GROUP BY w),
n AS (SELECT count(*) AS n FROM w),
p AS (SELECT tok[i] AS first, tok[i + 1] AS second FROM t, generate_series(1, len(tok) - 1) g(i)),
pc AS (SELECT first, second, count(*) AS pair_count FROM p GROUP BY ALL HAVING count(*) >= 5)
SELECT first, second, pair_count, log2(pair_count * n.n / (a.c * b.c)) AS pmi
FROM pc JOIN c a ON a.w = first JOIN c b ON b.w = second, n
"""

CORPUS_CONCORDANCE_SQL = f"""
WITH t AS (SELECT doc_id, {_TOK} AS tok FROM documents)
SELECT doc_id, CAST(i - 1 AS INTEGER) AS position,
       array_to_string(tok[greatest(i - 5, 1):i - 1], ' ') AS left_context,
       array_to_string(tok[i + 1:least(i + 5, len(tok))], ' ') AS right_context
FROM t, generate_series(1, len(tok)) g(i) WHERE tok[i] = 'and'
"""

CHUNK_CHARS_SQL = """
SELECT doc_id, CAST(k AS INTEGER) AS chunk_index, CAST(k * 450 AS INTEGER) AS char_start,
       CAST(k * 450 + length(substring(text, k * 450 + 1, 500)) AS INTEGER) AS char_end,
       substring(text, k * 450 + 1, 500) AS text
FROM documents, generate_series(0, CAST(ceil(length(text) / 450.0) AS BIGINT) - 1) g(k)
WHERE text IS NOT NULL AND length(text) > 0 AND k * 450 < length(text)
"""

TRIM_CONVERSATIONS_SQL = """
WITH c AS (SELECT *, CAST(coalesce(len(regexp_extract_all(text, '\\S+')), 0) AS INTEGER) AS tokens,
                  row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, text NULLS FIRST) AS rn
           FROM conversations),
s AS (SELECT *, rn = 1 AND role = 'system' AS is_system FROM c),
t AS (SELECT *, sum(CASE WHEN is_system THEN tokens ELSE 0 END) OVER (PARTITION BY conv_id) AS st,
             sum(CASE WHEN is_system THEN 0 ELSE tokens END) OVER (PARTITION BY conv_id ORDER BY rn DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fe FROM s),
f AS (SELECT *, NOT is_system AND st + fe <= 2000 AS fits FROM t),
u AS (SELECT *, min(CASE WHEN fits AND role = 'user' THEN rn END) OVER (PARTITION BY conv_id) AS fu FROM f)
SELECT conv_id, turn, role, text, tokens FROM u WHERE is_system OR (fits AND fu IS NOT NULL AND rn >= fu)
"""

KEYWORD_SEARCH_SQL = f"""
WITH dt AS (SELECT DISTINCT doc_id, unnest({_TOK}) AS term FROM documents),
q AS (SELECT DISTINCT item_id, unnest({_TOK}) AS term FROM benchmark),
qn AS (SELECT item_id, count(*) AS query_terms FROM q GROUP BY item_id),
h AS (SELECT q.item_id, dt.doc_id, count(*) AS hits FROM q JOIN dt USING (term) GROUP BY ALL)
SELECT h.item_id, h.doc_id, qn.query_terms FROM h JOIN qn USING (item_id) WHERE h.hits = qn.query_terms
"""

BM25_SEARCH_SQL = """
WITH t AS (SELECT doc_id, coalesce(regexp_extract_all(text, '\\S+'), []) AS tok FROM documents),
st AS (SELECT count(*) AS n, avg(len(tok)) AS avgdl FROM t),
tf AS (SELECT doc_id, term, count(*) AS f FROM (SELECT doc_id, unnest(tok) AS term FROM t) GROUP BY ALL),
nt AS (SELECT term, count(*) AS nt FROM tf GROUP BY term),
idf0 AS (SELECT term, ln(st.n - nt + 0.5) - ln(nt + 0.5) AS idf FROM nt, st),
idf AS (SELECT term, CASE WHEN idf < 0 THEN 0.25 * (SELECT avg(idf) FROM idf0) ELSE idf END AS idf FROM idf0),
q AS (SELECT item_id, term, count(*) AS qn FROM (SELECT item_id, unnest(regexp_extract_all(text, '\\S+')) AS term
      FROM benchmark) GROUP BY ALL),
s AS (SELECT q.item_id, tf.doc_id, sum(q.qn * idf.idf * tf.f * 2.5 / (tf.f + 1.5 * (0.25 + 0.75 * len(t.tok) / st.avgdl)))
        AS score
      FROM q JOIN idf USING (term) JOIN tf USING (term) JOIN t USING (doc_id), st GROUP BY ALL),
a AS (SELECT * FROM s UNION ALL
      SELECT b.item_id, d.doc_id, 0.0 FROM benchmark b, (SELECT doc_id FROM documents ORDER BY doc_id LIMIT 4) d),
m AS (SELECT item_id, doc_id, max(score) AS score FROM a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS rank FROM m)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM r WHERE rank <= 4
"""

TEXT_STATISTICS_SQL = """
SELECT doc_id, CAST(coalesce(length(text), 0) AS BIGINT) AS n_chars,
  CAST(coalesce(len(regexp_extract_all(text, '\\S+')), 0) AS BIGINT) AS n_words,
  CAST(coalesce(len(regexp_extract_all(text, '[.!?]+')), 0) AS BIGINT) AS n_sentences,
  CAST(coalesce(len(regexp_extract_all(text, '\\p{P}')), 0) AS BIGINT) AS n_punct,
  CASE WHEN len(regexp_extract_all(text, '\\p{L}')) > 0
       THEN len(regexp_extract_all(text, '\\p{Lu}')) / len(regexp_extract_all(text, '\\p{L}')) END AS upper_ratio,
  coalesce(contains(text, 'http://') OR contains(text, 'https://') OR contains(text, 'www.'), false) AS has_url,
  coalesce(regexp_matches(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}'), false) AS has_email
FROM documents
"""

DETECT_LANGUAGE_SQL = f"""
WITH t AS (SELECT doc_id, lang, unnest({_TOK}) AS term FROM documents),
c AS (SELECT doc_id, term, count(*) AS n FROM t GROUP BY ALL),
p AS (SELECT lang, term, count(*) AS c FROM t WHERE lang IS NOT NULL GROUP BY ALL),
tl AS (SELECT lang, sum(c) AS cl FROM p GROUP BY lang),
v AS (SELECT count(DISTINCT term) AS v FROM t),
dl AS (SELECT doc_id, sum(n) AS dn FROM c GROUP BY doc_id),
s1 AS (SELECT c.doc_id, p.lang, sum(c.n * ln(p.c + 1)) AS s FROM c JOIN p USING (term) GROUP BY ALL),
sc AS (SELECT dl.doc_id, tl.lang, coalesce(s1.s, 0) - dl.dn * ln(tl.cl + v.v) AS score
       FROM dl, tl, v LEFT JOIN s1 ON s1.doc_id = dl.doc_id AND s1.lang = tl.lang),
b AS (SELECT doc_id, lang AS predicted_lang FROM (SELECT *, row_number() OVER (PARTITION BY doc_id
        ORDER BY score DESC, lang) AS rn FROM sc) WHERE rn = 1)
SELECT d.doc_id, d.lang, b.predicted_lang, b.predicted_lang = d.lang AS correct
FROM documents d LEFT JOIN b USING (doc_id)
"""

ASSEMBLE_CONTEXT_SQL = f"""
WITH h AS ({BM25_SEARCH_SQL})
SELECT h.item_id, string_agg(coalesce(d.text, ''), chr(10) || chr(10) ORDER BY h.rank) AS context,
       list(d.source ORDER BY h.rank) AS sources, list(h.doc_id ORDER BY h.rank) AS doc_ids
FROM h JOIN documents d USING (doc_id) GROUP BY h.item_id
"""
