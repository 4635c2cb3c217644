"""Allow or block web pages by url: rules first, then what path templates tell.

Paths form a tree of templates, built level by level. Segments that vary (numbers, names seen
about once) become ``*``. Two kinds of labels judge a template:

- What the rules say of the pages that they fit. Hosts share this evidence: a template starts
  with its path's share of allowed pages over all hosts, so a host without rules learns from
  the others, and then moves towards its own share.
- Whether the text of its pages is readable. Here each host has a tree of its own.

Each share is smoothed towards its parent's; a branch that does not differ from its parent by
more than chance is merged into it. Everything is DataFrame aggregation and joins on template
keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.text import read_table
from ticklake.session import job_dir

#: (host, path, verdict). A rule fits its host and all subdomains if the path starts with the rule's; the longest wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
PRIOR_PAGES = 20
BLOCK_BELOW = 0.3
SIMILAR_DEVIATIONS = 2
VARIED_SEGMENTS = 20
SPLIT_PAGES = 20

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url. Both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _CAPITALS, _SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _deciding_rule(rules: tuple[tuple[str, str, str], ...], result: int) -> Column:
    """The longest fitting rule as text (``result`` 0) or its verdict (1); null if none fits."""
    dotted, found = F.concat(F.lit("."), F.col("host")), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        found = F.when(dotted.endswith(f".{host}") & F.col("path").startswith(path), (host + path, verdict)[result]).otherwise(found)
    return found


def _with_readable(pages: DataFrame) -> DataFrame:
    """The pages with ``readable``: false for text of mostly symbols, capitals, odd words or few different ones; null without words."""
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    text = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    pages = pages.withColumn("_text", text).withColumn("_words", F.filter(F.split("_text", r"\s+"), lambda w: w != ""))
    pages = pages.withColumns({"_n": F.size("_words"), "_chars": F.length(F.array_join("_words", ""))})
    count = lambda characters: F.length("_text") - F.length(F.translate("_text", characters, ""))
    n, chars = F.col("_n"), F.col("_chars")
    odd = ((count("#*$%&|<>") > 0.2 * n) | (count("!") > 0.3 * n) | (count(_CAPITALS) > 0.3 * chars) | ~chars.between(2 * n, 15 * n)
           | (F.size(F.array_distinct("_words")) < 0.25 * F.least(n, F.lit(2000))))
    return pages.withColumn("readable", F.when(n > 0, ~odd))


def _moved(templates: DataFrame, kind: str, keys: list[str], among: Column) -> DataFrame:
    """Move ``<kind>_share`` of the templates ``among`` the given to the smoothed share of their branch, unless similar."""
    share, moved = F.col(f"{kind}_share"), f"{kind}_moved"
    branches = templates.where(among).groupBy(*keys).agg(
        F.sum(f"{kind}_good").alias("good"), F.sum(f"{kind}_all").alias("all"), F.first(share).alias("parent"))
    own = (F.col("good") + PRIOR_PAGES * F.col("parent")) / (F.col("all") + PRIOR_PAGES)
    chance = F.sqrt(F.col("parent") * (1 - F.col("parent")) * F.col("all"))
    differs = F.abs(F.col("good") - F.col("all") * F.col("parent")) > SIMILAR_DEVIATIONS * chance
    branches = branches.where(differs).select(*keys, own.alias(moved))
    joined = templates.join(branches, keys, "left")
    return joined.withColumn(f"{kind}_share", F.when(among, F.coalesce(moved, share)).otherwise(share)).drop(moved)


def _template_shares(shapes: DataFrame, folder: str) -> DataFrame:
    """``host, shape, text_share, rule_share`` of every path shape of a host, which start at the empty ``branch``.

    A branch is split further while it has at least ``SPLIT_PAGES`` pages over all hosts. That
    also ends the growth on paths of endless depth.
    """
    found = shapes.agg(F.coalesce(F.sum("text_good"), F.lit(0)), F.coalesce(F.sum("text_all"), F.lit(0))).first()
    templates = shapes.withColumns({"text_share": F.lit((found[0] + 1) / (found[1] + 2)), "rule_share": F.lit(0.5)})
    templates, level = _moved(templates, "text", ["host"], F.lit(True)), 0
    while True:
        name = F.get(F.split("shape", "/"), F.lit(level))
        varied = F.approx_count_distinct(name) > F.greatest(F.lit(VARIED_SEGMENTS), F.sum("n") / 2)
        below = templates.where(name.isNotNull()).groupBy("host", "branch").agg(varied.alias("varied"), F.sum("n").alias("pages"))
        split = below.groupBy("branch").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= SPLIT_PAGES).select("branch", F.lit(True).alias("split"))
        templates = templates.join(below.drop("pages").join(split, "branch"), ["host", "branch"], "left")
        grows = F.col("split").isNotNull() & name.isNotNull()
        templates = templates.withColumns({"grown": grows, "branch": F.when(grows, F.concat_ws("/", "branch", F.when(F.col("varied"), "*").otherwise(name))).otherwise(F.col("branch"))})
        templates = stored(templates.drop("varied", "split"), f"{folder}/{level}")
        if templates.where("grown").isEmpty():
            return _moved(templates, "rule", ["host", "branch"], F.lit(True)).select("host", "shape", "text_share", "rule_share")
        templates = _moved(templates, "text", ["host", "branch"], F.col("grown"))
        templates, level = _moved(templates, "rule", ["branch"], F.col("grown")).drop("grown"), level + 1


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, allowed_share`` for every page row.

    ``verdict`` is the longest fitting rule's, or else "block" if ``allowed_share`` is below
    ``BLOCK_BELOW``, and "allow" otherwise. ``allowed_share`` is the lower of the template's two
    smoothed shares: of pages that rules allow, and of pages with readable text. Pages without a
    rule or without ``html`` do not count for the one or the other. ``rule`` is null where none
    fits. A null url, or one without ``://``, has an empty host and path. Null and repeated ids
    are passed through. The rules become part of the query plan, so they should number in the
    hundreds at most.
    """
    host, path = url_parts(F.coalesce("url", F.lit("")))
    parsed = _with_readable(pages).select("page_id", host.alias("host"), path.alias("path"), "readable")
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.array_join(F.transform(segments, lambda s: F.when(s.rlike(r"\d"), "*").otherwise(s)), "/")
    parsed = parsed.withColumns({"rule": _deciding_rule(rules, 0), "ruled": _deciding_rule(rules, 1), "shape": shape})
    shapes = parsed.groupBy("host", "shape", F.lit("").alias("branch")).agg(
        F.count("*").alias("n"), F.count("readable").alias("text_all"), F.count_if("readable").alias("text_good"),
        F.count("ruled").alias("rule_all"), F.count_if(F.col("ruled") == "allow").alias("rule_good"))
    folder = job_dir(pages.sparkSession, "url-templates")
    templates = _template_shares(stored(shapes, f"{folder}/shapes"), f"{folder}/levels")  # the texts are read once
    share = F.least("text_share", "rule_share")
    verdict = F.coalesce("ruled", F.when(share < BLOCK_BELOW, "block").otherwise("allow"))
    return parsed.drop("readable").join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), share.alias("allowed_share"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Url verdicts of every page of ``folder``."""
    return filter_urls(read_table(spark, folder, "pages"))
