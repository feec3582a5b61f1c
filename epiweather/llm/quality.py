"""Quality rules whose cutoffs are certified on labelled documents.

Fixed rules reject documents with few words or much repetition. Beyond them, each
signal below gets a cutoff per stratum (a language), taken from a fixed list. A
cutoff may be used only if an exact binomial test on the labelled good documents
shows that it rejects less than its share of ``risk``, so that all signals together
reject less than ``risk`` of a stratum's good documents. Risk and error probability are
split over the signals that find bad documents, the latter over all strata; within one, cutoffs are tested from the loosest on and
testing stops at the first failure, so all conclusions hold together. A stratum with
too few labels gets no cutoff and keeps what the fixed rules keep.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweather.session import materialize

WINDOW = 5
_SPACE = r"\x20\x09-\x0D"
#: Shares over which a document may be rejected, from the loosest on.
CUTOFFS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05)
SIGNALS = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def text_signals(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text.

    ``n_words``: runs of characters other than space and \\t-\\r; ``word_chars``: their
    code points; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a
    word that equal an earlier one; ``n_repeat_words``: words in runs of five words that
    occur twice or more. A null text has none of them.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.regexp_replace(text, rf"\A[{_SPACE}]+|[{_SPACE}]+\z", "")
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, f"[{_SPACE}]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    counted = docs.select(
        *others,
        words.alias("_words"),
        lines.alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    hashed = counted.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    counts = [*others, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    runs = F.when(
        F.col("n_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
            lambda at: F.xxhash64(*(F.get("_hashes", at + k) for k in range(WINDOW))),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    with_runs = hashed.select(*counts, runs.alias("_runs"))
    repeats = F.size("_runs") > F.size(F.array_distinct("_runs"))
    placed = F.sort_array(F.transform("_runs", lambda x, at: F.struct(x.alias("run"), at.alias("at"))))
    in_order = with_runs.select(*counts, F.when(repeats, placed).alias("_placed"))
    last = F.size("_placed") - 1

    def same(a: Column, b: Column) -> Column:
        return F.get("_placed", a)["run"] == F.get("_placed", b)["run"]

    again = F.transform(
        F.filter(
            F.sequence(F.lit(0), last), lambda k: ((k > 0) & same(k, k - 1)) | ((k < last) & same(k, k + 1))
        ),
        lambda k: F.get("_placed", k)["at"],
    )
    repeated = in_order.select(*counts, F.when(F.col("_placed").isNotNull(), F.sort_array(again)).alias("_again"))
    covered = F.aggregate(
        "_again",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda sum_, at: F.struct(at.alias("last"), (sum_["n"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("n")),
        lambda sum_: sum_["n"],
    )
    return repeated.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _chance(n: Column, rejected: Column, risk: Column) -> Column:
    """Probability of at most ``rejected`` of ``n`` if each is rejected with ``risk``."""
    odds = F.ln(risk / (1 - risk))
    first = F.struct((n * F.ln(1 - risk)).alias("log"), F.exp(n * F.ln(1 - risk)).alias("sum"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln((n - k + 1) / k) + odds
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    # From the mean on the chance is near a half or more, which never passes.
    return F.when(rejected < n * risk, F.aggregate(steps, first, add, lambda s: s["sum"])).otherwise(1.0)


def certified_cutoffs(labelled: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Choose a cutoff for each ``stratum`` and ``signal`` that can have one.

    ``labelled`` has ``stratum``, the signals and ``good`` (0 or 1). Of the certified
    cutoffs, the one is taken that rejects the most bad documents, and of equal ones the
    loosest. Cutoffs that reject no bad document are not used.
    """
    share = F.explode(F.array(*(F.struct(F.lit(name).alias("signal"), F.col(name).alias("value")) for name in SIGNALS)))
    cutoff = F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("step", "cutoff")
    good, over = F.col("good") == 1, F.col("value") > F.col("cutoff")
    tested = (
        labelled.select("stratum", "good", share.alias("s"))
        .select("stratum", "good", "s.signal", "s.value", cutoff)
        .groupBy("stratum", "signal", "step", "cutoff")
        .agg(
            F.count_if(good).alias("n_good"),
            F.count_if(good & over).alias("good_rejected"),
            F.count_if(~good & over).alias("bad_rejected"),
        )
    )
    tests = Window.partitionBy(F.lit(0))
    looser = Window.partitionBy("stratum", "signal").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only signals that find some bad document, if only at their tightest cutoff, can be used.
    # The good documents have no say in that, so these signals alone share risk and error.
    useful = F.count_if((F.col("step") == len(CUTOFFS) - 1) & (F.col("bad_rejected") > 0))
    share_of_risk = F.lit(risk) / F.greatest(useful.over(Window.partitionBy("stratum")), F.lit(1))
    families = F.greatest(useful.over(tests), F.lit(1))
    passed = _chance(F.col("n_good"), F.col("good_rejected"), share_of_risk) <= error / families
    return (
        tested.withColumn("passed", F.min(passed).over(looser))
        .where("passed AND bad_rejected > 0")
        .groupBy("stratum", "signal")
        .agg(F.max(F.struct("bad_rejected", "cutoff"))["cutoff"].alias("cutoff"))
    )


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Signals and verdict of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``stratum`` (null is one of its own), ``labels``
    ``doc_id`` and ``good`` (0 or 1; null rows are left out). Returns ``doc_id``, the counts
    of ``text_signals``, ``base_failed`` (under ten words, or over a fifth in repeated runs)
    and ``kept``. Repeated rows get equal results; other columns are ignored.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col("stratum").cast("string")), F.lit("")).alias("stratum")
    signals = materialize(text_signals(docs.select("doc_id", stratum, "text")), "signals")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = signals.withColumn("base_failed", failed).withColumns({k: F.expr(v) for k, v in SIGNALS.items()})
    known = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    cutoffs = certified_cutoffs(judged.where("NOT base_failed").join(known, "doc_id"), risk, error)
    by_stratum = cutoffs.groupBy("stratum").agg(
        *(F.max(F.when(F.col("signal") == name, F.col("cutoff"))).alias(f"{name}_cutoff") for name in SIGNALS)
    )
    over = F.lit(False)
    for name in SIGNALS:
        over = over | F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False))
    return judged.join(by_stratum, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"),
    )
