import re
from collections import Counter

from pyspark.sql import functions as F

from labelwise.llm import quality_rules, url_filter

#: Made-up texts for the counts.
TEXTS = ["a b c a b c a", "x\n\nx\n \nx y", "#1 *2* <b>", "", None, " \t ", "one two", "w " * 5000,
         " ".join(f"w{i}" for i in range(60)), "é ü\u00a0ß\x0bz"]


def _expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_counts_equal_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, rules int")
    rows = quality_rules.judge(docs).collect()
    assert {r.doc_id: tuple(r.rules[c] for c in quality_rules.COUNTS) for r in rows} == {
        i: _expected(t) for i, t in enumerate(TEXTS)}
    assert {r.doc_id for r in rows if r.rules.kept} == {8}
    assert quality_rules.judge(docs.where(F.lit(False))).count() == 0


def test_hosts_that_fail_too_often_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", i % 10 == 0) for i in range(200)] + [("fine", i % 10 != 0) for i in range(200)] + [("small", False)]
    docs = spark.createDataFrame([(i, good if ok else "short", host) for i, (host, ok) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    kept = Counter(r.source for r in quality_rules.judge(docs).where("rules.kept").collect())
    assert kept == {"fine": 180}
    rejected = quality_rules.host_verdicts(docs.withColumn("failed", F.col("text") == "short"), "source", "failed")
    assert [r.host for r in rejected.where("rejected").collect()] == ["bad"]


QUESTION = "If Anna buys 12 apples and gives Anna 5 km of rope for 12 coins, how many coins will remain there?"


def test_urls_of_held_out_words_are_judged_alike_under_every_ending(spark):
    """Models trained on two thirds of the words judge made-up hosts of the others."""
    learned, held = ([[w for i, w in enumerate(words) if (i % 3 == 0) == out] for words in (url_filter.WANTED, url_filter.UNWANTED)]
                     for out in (False, True))
    judged = url_filter.judge_urls(url_filter.labelled_urls(spark, *held), rules={"none.invalid/": "block"},
                                   sample=url_filter.labelled_urls(spark, *learned))
    right = judged.groupBy("accepted", F.substring_index("host", ".", -1).alias("ending")).agg(
        F.avg(((F.col("verdict") == "allow") == F.col("accepted")).cast("int")).alias("share")).collect()
    shares = {(r.accepted, r.ending): r.share for r in right}
    for kind, least in ((True, 0.9), (False, 0.1)):
        own = [v for (accepted, _), v in shares.items() if accepted == kind]
        assert len(own) == 4, shares
        assert min(own) > least and max(own) - min(own) < 0.1, shares


def test_url_rules_and_model_verdicts(spark):
    """URLs are made up; no rule covers the ``.site`` hosts that the models judge."""
    rows = []
    odd = [(1000, "HTTP://Www.Example.NET/en/?q"), (1001, "no scheme"), (1002, None), (1003, "x://example.net"),
           (1004, "http://notexample.net/en/"), (1005, "http://casino-win-x.site/x/1"), (1006, "http://garden-x.site/fr/1")]
    pages = spark.createDataFrame(rows + odd, "page_id long, url string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in url_filter.judge_urls(pages).collect() if r.page_id >= 1000}
    assert (found[1000].host, found[1000].path, found[1000].rule) == ("www.example.net", "/en/", "example.net/en/")
    assert [(found[i].host, found[i].path, found[i].rule) for i in (1001, 1002)] == [("", "", None)] * 2
    assert found[1003].rule is None and found[1004].rule == "net/"
    assert (found[1005].verdict, found[1006].verdict) == ("block", "allow")
    assert url_filter.judge_urls(pages.where(F.lit(False))).count() == 0
