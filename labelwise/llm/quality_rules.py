"""Quality rules per document, and verdicts on hosts that fail them too often.

Every document is measured with built-in functions only.  Failures are counted by
host, and each host's failure rate is shrunk towards the corpus by a beta prior
fitted to all hosts, so a host with few documents is not condemned by them.  A host
whose rate lies above the limit with near certainty is rejected, and the verdict
joins back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwise.llm.staging import columns_of, let, small_side, staged
from labelwise.tables import read_table

#: A host is rejected when its failure rate exceeds this share by two standard deviations.
MAX_HOST_FAILURES = 0.5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, i: (x.h == F.get(s, i - 1).h) | (x.h == F.get(s, i + 1).h)), lambda x: x.i))
        return let(F.sort_array(twice), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.coalesce(F.least(x - F.get(p, i - 1), F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, x: total + x))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    some = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) < 3, 0).otherwise(some)


def rule_counts(text: Column) -> Column:
    """A struct of COUNTS for a text; all are 0 for a null text.

    Words are ``[^\\x20\\x09-\\x0D]+``.  ``word_chars`` are their characters,
    ``n_symbols`` those of ``#*$%&|<>``.  ``n_dup_lines`` are lines with a word that
    equal an earlier line.  ``n_repeat_words`` are the words in three-word windows
    that occur at least twice, the first included.
    """
    text = F.coalesce(text, F.lit(""))
    packed = _without(text, SPACES)
    words = F.split(F.btrim(text, F.lit(SPACES)), "[ \\t-\\r]+")
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACES) != "")
    in_words = let(words, lambda w: F.struct(F.size(w).alias("n"), _repeated(w).alias("repeated")))
    return let(in_words, lambda w: F.struct(
        F.when(packed == "", 0).otherwise(w.n).cast("long").alias("n_words"),
        F.length(packed).cast("long").alias("word_chars"),
        (F.length(packed) - F.length(_without(packed, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        w.repeated.cast("long").alias("n_repeat_words")))


def base_failed(counts: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (counts.n_words < 50) | (100 * counts.n_repeat_words > 50 * counts.n_words)


def mostly_symbols(counts: Column) -> Column:
    """More than a tenth of the characters are symbols."""
    return 10 * counts.n_symbols > counts.word_chars


def host_verdicts(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: documents, failures, shrunken rate and whether it is rejected.

    The beta prior has the mean and spread of the hosts' rates (method of moments,
    hosts weighted alike).  With one host, or hosts that all have one rate, the prior
    weighs as much as one document.
    """
    hosts = staged(judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread")).first()
    mean = min(max(prior["mean"] or 0.0, 0.01), 0.99)
    weight = max(mean * (1 - mean) / prior["spread"] - 1, 1.0) if prior["spread"] else 1.0
    seen = F.col("n") + weight
    shrunk = (F.col("failures") + mean * weight) / seen
    deviation = F.sqrt(shrunk * (1 - shrunk) / (seen + 1))
    return hosts.select("host", "n", "failures", shrunk.alias("rate"),
                        (shrunk - 2 * deviation > MAX_HOST_FAILURES).alias("rejected"))


def judge(docs: DataFrame, text_col: str = "text", host_col: str = "source", out: str = "rules",
          keep: list[str] | None = None) -> DataFrame:
    """Add struct ``out``: COUNTS, base_failed and kept, for every row of ``docs``.

    ``keep`` names the other columns to return, by default all; a column named like
    ``out`` is replaced.  A document is kept unless it fails a rule (``base_failed``,
    ``mostly_symbols``) or its host is rejected.  Null texts fail, and rows without a host are judged on their own.
    Repeated rows each count.  An empty table gives no rows.
    """
    columns = columns_of(docs, [c for c in (docs.columns if keep is None else keep) if c != out])
    text, host = columns_of(docs, [text_col, host_col])
    judged = staged(docs.select(F.struct(*columns).alias("doc"), host.alias("host"), rule_counts(text).alias("rules"))
                    .withColumn("failed", base_failed(F.col("rules")) | mostly_symbols(F.col("rules"))), "rule-counts")
    bad = host_verdicts(judged, "host", "failed").where("rejected").select("host", "rejected")
    verdict = ~(F.col("failed") | F.coalesce("rejected", F.lit(False)))
    fields = [F.col(f"rules.{c}").alias(c) for c in COUNTS]
    verdicts = F.struct(*fields, base_failed(F.col("rules")).alias("base_failed"), verdict.alias("kept"))
    return (judged.join(small_side(staged(bad, "rejected-hosts")), "host", "left")
            .select("doc.*", verdicts.alias(out)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge(read_table(spark, tables, "documents"), keep=["doc_id"]).select("doc_id", "rules.*")
