"""URL verdicts from host and path rules, and from character models where no rule fits.

A labelled sample of URLs trains two character models, one of wanted and one of
unwanted URLs.  Each predicts a character from the two before it, smoothed towards
shorter contexts (Witten-Bell).  A URL without a rule is judged by the difference of
the two log-likelihoods per character, against a threshold calibrated on the wanted
URLs.  In the sample, both kinds have the same domain endings and paths, so that the
models learn names and not endings.  All steps are built-in functions; the models are one array of fixed size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelwise.llm.staging import let
from labelwise.tables import read_table

#: Characters of the models: letters, a digit, separators and any other; 0 is the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-~"
SIZE = len(ALPHABET) + 1
#: Words of site names that a text corpus wants, and of those it does not want.
WANTED = ("garden news music travel school library history science kitchen recipe health weather city museum forum "
          "teacher photo nature river mountain house family letter story theater culture region county church "
          "weekly herald journal research institute college sport tennis chess radio guitar painting language "
          "computer software engineer medicine doctor village market bakery coffee the other that there with").split()
UNWANTED = ("casino poker slots bet bets betting jackpot win winner bonus lottery adult porn sex xxx nude cams escort "
            "pills viagra cheap discount replica loan loans payday credit cash money spam ads ad track tracker click "
            "popup banner affiliate farm seo backlinks free download crack keygen torrent warez").split()
ENDINGS, FOLDERS = ("com", "net", "org", "info"), ("en/1", "de/1.html", "fr/1/", "es/1")
SUBDOMAINS = ("", "www.", "m.", "blog.")
#: Share of wanted URLs with unknown words that the threshold may block.
MISSED = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Rules of the crawl: host and path prefix, and what they decide.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for a null or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null; a rule also fits subdomains and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """A number for each character of a URL together with the two before it."""
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""))
    known = F.regexp_replace(F.regexp_replace(rest, "[0-9]", "0"), r"[^a-z0/.\-]", "~")
    codes = F.transform(F.filter(F.split(known, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    before = lambda c, i: F.coalesce(F.get(c, i), F.lit(0))
    return let(codes, lambda c: F.transform(
        c, lambda x, i: (before(c, i - 2) * SIZE + before(c, i - 1)) * SIZE + x))


def _log_probability(counts: DataFrame, n: str) -> DataFrame:
    """Add column ``n`` + "_log": the smoothed log-probability of each gram's last character."""
    followers = lambda *by: F.count_if(F.col(f"{n}_here") > 0).over(Window.partitionBy(*by))
    total = lambda *by: F.sum(n).over(Window.partitionBy(*by))
    grams = (counts.withColumn(f"{n}_one", total("c")).withColumn(f"{n}_two", total("b", "c"))
             .withColumn(f"{n}_all", F.sum(n).over(Window.partitionBy(F.lit(0)))))
    p = (F.col(f"{n}_one") + 1) / (F.col(f"{n}_all") + SIZE)
    for count, context, by in ((f"{n}_two", total("b"), ("a", "b")), (n, total("a", "b"), ("a", "b"))):
        grams = grams.withColumn(f"{n}_here", F.col(count))
        kinds = followers(*by)
        grams = grams.withColumn("_kinds", F.greatest(kinds, F.lit(1))).withColumn("_context", context)
        p = (F.col(count) + F.col("_kinds") * p) / (F.col("_context") + F.col("_kinds"))
        grams = grams.withColumn("_p", p)
        p = F.col("_p")
    return grams.withColumn(f"{n}_log", F.log("_p")).drop(f"{n}_here", f"{n}_one", f"{n}_two", f"{n}_all",
                                                        "_kinds", "_context", "_p")


def labelled_urls(spark: SparkSession, wanted: list[str] = WANTED, unwanted: list[str] = UNWANTED) -> DataFrame:
    """The training sample (url, accepted, held): every pair of words of one kind, under each ending.

    ``held`` is true for pairs of held-out words, a third of all, false for pairs of others, and
    null for mixed pairs.  The size depends on the word lists alone, about 17,000 URLs.  The
    hosts are made up and lie under the reserved name ``example``.
    """
    each = lambda values: F.explode(F.lit(list(values)))
    kinds = [spark.range(1).select(F.lit(kind).alias("accepted"), F.posexplode(F.lit(words)).alias("i", "one"))
             .select("*", F.posexplode(F.lit(words)).alias("j", "two")) for kind, words in ((True, wanted), (False, unwanted))]
    rows = kinds[0].unionAll(kinds[1]).withColumn("ending", each(ENDINGS))
    pick = lambda values, seed: F.get(F.lit(list(values)), F.pmod(F.xxhash64(F.lit(seed), "one", "two", "ending"), F.lit(len(values))).cast("int"))
    held = [F.col(i) % 3 == 0 for i in ("i", "j")]
    return rows.select("accepted", F.when(held[0] == held[1], held[0]).alias("held"), F.concat(
        F.lit("https://"), pick(SUBDOMAINS, 1), "one", F.lit("-"), "two", F.lit(".example."), "ending", F.lit("/"), pick(FOLDERS, 2)).alias("url"))


def fit_ratio(urls: DataFrame, url_col: str, accepted: Column) -> Column:
    """A constant array: each gram's log-likelihood as accepted less that as blocked.

    ``accepted`` is true, false or null (not used).  All URLs count; the counts are
    combined before they are shuffled and have at most one row per gram.  The driver
    receives the finished array, whose size is fixed by the alphabet.
    """
    seen = (urls.select(accepted.alias("accepted"), F.explode(_grams(F.col(url_col))).alias("gram"))
            .where("accepted is not null").groupBy("gram")
            .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")))
    grid = (urls.sparkSession.range(SIZE ** 3).withColumnRenamed("id", "gram").join(seen, "gram", "left")
            .na.fill(0, ["good", "bad"])
            .select("gram", "good", "bad", F.floor(F.col("gram") / SIZE ** 2).alias("a"),
                    (F.floor(F.col("gram") / SIZE) % SIZE).alias("b"), (F.col("gram") % SIZE).alias("c")))
    both = _log_probability(_log_probability(grid, "good"), "bad")
    ratios = both.select("gram", (F.col("good_log") - F.col("bad_log")).alias("ratio")).orderBy("gram").collect()
    return F.split(F.lit(",".join(f"{row.ratio:.5f}" for row in ratios)), ",").cast("array<double>")


def url_score(url: Column, ratio: Column) -> Column:
    """Log-likelihood difference per character; 0 for an empty URL."""
    return let(_grams(url), lambda g: F.when(F.size(g) > 0, F.aggregate(
        g, F.lit(0.0), lambda total, x: total + F.get(ratio, x)) / F.size(g)).otherwise(0.0))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: dict[str, str] | None = None,
               sample: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, score and verdict (allow or block) to every row.

    Columns of those names are replaced.  Where no rule fits, a URL is blocked if its
    score is below the threshold, which lies at 0 or lower.  Models of the sample's other
    URLs put only 1 % of its held-out wanted URLs below it.  ``sample`` has the columns of
    ``labelled_urls``, which is the default.  Null and empty
    URLs are allowed.  The pages are read once and not shuffled.
    """
    rules = RULES if rules is None else rules
    kept = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "score", "verdict")]
    host, path = host_and_path(F.col(url_col))
    ruled = pages.select(*kept, host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    decision = reduce(lambda found, r: found.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ""))
    sample = labelled_urls(pages.sparkSession) if sample is None else sample
    trial = fit_ratio(sample.where("not held"), "url", F.col("accepted"))
    lowest = (sample.where("held and accepted")
              .agg(F.percentile_approx(url_score(F.col("url"), trial), F.lit(MISSED))).first()[0])
    ratio = fit_ratio(sample, "url", F.col("accepted"))
    scored = ruled.withColumn("score", url_score(F.col(url_col), ratio))
    own = F.when(F.col("score") < min(lowest or 0.0, 0.0), "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(decision, own))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    judged = judge_urls(read_table(spark, tables, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
