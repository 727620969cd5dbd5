"""Text quality rules whose cutoffs provably spare good documents.

Each rule rejects documents on which one measure exceeds a cutoff.  How strict a cutoff may
be is learned from labelled documents, separately for every language: going from lenient to
strict, a cutoff is accepted while an exact binomial test shows, from the good documents it
rejects, that it rejects no more than the allowed share of all good documents.  The tests
stop at the first failure, so trying many cutoffs adds no error, and the error level is
divided by the number of languages and rules tested.

Everything here is a DataFrame expression and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.sources.tables import table

SYMBOLS = "#*$%&|<>"
#: All rules together may reject this share of the good documents of a language ...
MAX_FALSE_REJECTION = 0.01
#: ... and the chance that any rule in any language exceeds its part of it is at most this.
MAX_ERROR = 0.05
REPEAT_WORDS = 8
CUTOFFS = tuple(round(0.9 * 0.8**k, 6) for k in range(24))
_SPACES = " \t\n\x0b\x0c\r"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pair_hashes(hashes: Column, gap: int) -> Column:
    """Hash of each element with the one ``gap`` places on."""
    return _let(hashes, lambda h: F.zip_with(
        F.slice(h, 1, F.size(h) - gap), F.slice(h, gap + 1, F.size(h) - gap), lambda a, b: F.xxhash64(a, b)
    ))


def repeated_words(words: Column) -> Column:
    """How many words lie in an eight-word window that occurs at least twice in the same text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for gap in (1, 2, 4):
        hashes = _pair_hashes(hashes, gap)

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ranked, lambda r: F.filter(r, lambda x, k: (
            F.coalesce(F.get(r, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(r, k + 1)["h"] == x["h"], F.lit(False))
        )))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        # Each start adds the words up to the next one, and no more than a window's.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WORDS).alias("at")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_WORDS), i - a["at"])).alias("n"), i.alias("at")),
            lambda a: a["n"],
        )

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= REPEAT_WORDS, 0).otherwise(counted)


def text_measures(docs: DataFrame, text: str, keep: dict[str, Column]) -> DataFrame:
    """``keep`` columns with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of each text."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(_SPACES))) > 0)
    read = docs.select(
        *(column.alias(name) for name, column in keep.items()),
        F.length(F.translate(body, _SPACES, "")).alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        _let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("again"))).alias("words"),
    )
    return read.select(
        *keep, F.col("words.n").cast("long").alias("n_words"), F.col("word_chars").cast("long"), F.col("n_symbols").cast("long"),
        F.col("lines.n").cast("long").alias("n_lines"), F.col("lines.again").cast("long").alias("n_dup_lines"),
        F.col("words.again").cast("long").alias("n_repeat_words"),
    )


def rule_shares() -> dict[str, Column]:
    """What each rule measures: the share of symbols, repeated lines and repeated words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "lines": share("n_dup_lines", "n_lines"),
        "words": share("n_repeat_words", "n_words"),
    }


def _binomial_tail(rejected: Column, good: Column, share: float) -> Column:
    """Chance of ``rejected`` or fewer among ``good`` documents if each were rejected with chance ``share``."""
    odds = F.log(F.lit(share / (1 - share)))
    first = good * F.log(F.lit(1 - share))
    step = lambda a, i: a["term"] + F.log((good - i + 1) / i) + odds
    total = F.aggregate(
        F.sequence(F.lit(1), F.greatest(rejected, F.lit(1)).cast("int")),
        F.struct(first.alias("term"), F.exp(first).alias("sum")),
        lambda a, i: F.struct(step(a, i).alias("term"), (a["sum"] + F.exp(step(a, i))).alias("sum")),
        lambda a: a["sum"],
    )
    return F.when(rejected >= share * good, 1.0).when(rejected == 0, F.exp(first)).otherwise(total)


def safe_cutoffs(measured: DataFrame, good: Column, max_false_rejection: float = MAX_FALSE_REJECTION, max_error: float = MAX_ERROR) -> DataFrame:
    """For each ``stratum``, a map from rule to the strictest safe cutoff.

    ``measured`` holds labelled documents with their measures; ``good`` tells which are good.
    A stratum with too few good documents to prove anything gets no cutoff, and none of its
    documents is rejected.
    """
    shares = rule_shares()
    grid = F.array(*map(F.lit, CUTOFFS))
    passed = (
        measured.where(good)
        .select("stratum", F.explode(F.create_map(*(x for name, s in shares.items() for x in (F.lit(name), s)))).alias("rule", "share"))
        .withColumn("beyond", F.size(F.filter(grid, lambda c: F.col("share") > c)))
        .groupBy("stratum", "rule", "beyond").agg(F.count("*").alias("n"))
        .groupBy("stratum", "rule").agg(F.sum("n").alias("good"), F.collect_list(F.struct("beyond", "n")).alias("counts"))
    )
    strata = passed.select("stratum").distinct().count()
    # The grid falls, so a document beyond k cutoffs is beyond the first k.
    tried = passed.select("stratum", "rule", "good", "counts", F.posexplode(grid).alias("k", "cutoff")).withColumn(
        "rejected", F.aggregate(F.filter("counts", lambda x: x["beyond"] > F.col("k")), F.lit(0).cast("long"), lambda a, x: a + x["n"])
    )
    tail = _binomial_tail(F.col("rejected"), F.col("good"), max_false_rejection / len(shares))
    safe = tail <= max_error / max(1, strata * len(shares))
    return (
        tried.groupBy("stratum", "rule")
        .agg(F.max(F.when(~safe, F.col("cutoff"))).alias("unsafe"), F.collect_list("cutoff").alias("cutoffs"))
        .withColumn("cutoff", F.array_min(F.filter("cutoffs", lambda c: c > F.coalesce("unsafe", F.lit(0.0)))))
        .where("cutoff IS NOT NULL").groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def judge_quality(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with measures.

    Documents fail at once with under 20 words or with over 30 % of words in repeated
    windows; others are kept unless a measure exceeds the cutoff of their stratum.
    ``cutoffs`` has one row for each language, which makes it small enough to broadcast.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    beyond = F.lit(False)
    for rule, share in rule_shares().items():
        beyond |= F.coalesce(share > F.col("cutoffs")[rule], F.lit(False))
    return measured.join(F.broadcast(cutoffs), "stratum", "left").withColumns({"base_failed": failed, "kept": ~failed & ~beyond})


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept.

    A NULL text has no words and fails.  Documents without a language share a stratum.
    """
    docs = table(spark, data_dir, "documents")
    keep = {"doc_id": F.col("doc_id"), "stratum": F.coalesce("lang", F.lit("und"))}
    measured = text_measures(docs, "text", keep).checkpoint()
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cutoffs = safe_cutoffs(measured.join(labels, "doc_id"), F.col("quality") == 1)
    return judge_quality(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
