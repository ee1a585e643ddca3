"""URL filters whose block decisions reach every alias of a page.

A rule names a host, with all its subdomains, and the start of a path; the longest rule that fits a URL
decides. A URL without a rule of its own may still be another name of a blocked page: redirects and
canonical links connect URLs, and a block anywhere in such a group holds for all its members, unless
their own rule allows them.

URLs are compared without scheme and fragment, which don't tell pages apart. Each distinct one is judged
once, however many rows have it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.graph import connected_components

ALLOW, BLOCK = "allow", "block"
#: Most labels that a host name has; more dots fit no rule.
_MOST_LABELS = 127
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HOST = r"(?s)^.*?://([^/?#]*)"
_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def url_host(url: Column) -> Column:
    """What lies between `://` and the path, A to Z in lower case; empty without `://` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _HOST, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without `://` and for null."""
    return F.coalesce(F.regexp_extract(url, _HOST + "([^?#]*)", 2), F.lit(""))


def _address(url: Column) -> Column:
    """Host, path and query; null for what is no URL."""
    return F.when(url.contains("://"), F.concat(url_host(url), F.regexp_extract(url, _HOST + "([^#]*)", 2)))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, host and path), such as ("block", "example.org/es/")."""
    entries = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in rules]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*entries).cast("array<struct<verdict:string,rule:string>>")))


def _attribute(tag: Column, name: str) -> Column:
    """The value of an HTML attribute, empty where it is missing."""
    return F.trim(F.concat(*(F.regexp_extract(tag, rf"(?i)\s{name}{_VALUE}", group) for group in (1, 2, 3))))


def declared_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(`source`, `target`) URLs that pages declare by canonical links and by redirects in their markup.

    Relative targets are completed. Pages without a URL or markup declare nothing.
    """

    def first_tag(name: str, attribute: str, value: str) -> Column:
        tags = F.regexp_extract_all(F.col(html_col), F.lit(rf"(?i)<{name}\s[^<>]*+>"), F.lit(0))
        return F.get(F.filter(tags, lambda tag: F.lower(_attribute(tag, attribute)) == value), 0)

    url = F.col(url_col)
    canonical = _attribute(first_tag("link", "rel", "canonical"), "href")
    moved = F.regexp_extract(_attribute(first_tag("meta", "http-equiv", "refresh"), "content"), r"(?i)url\s*=\s*['\"]?([^'\"]*)", 1)
    marked = pages.where(url.contains("://") & F.col(html_col).rlike(r"(?i)<link\s|<meta\s"))
    links = marked.select(url.alias("source"), F.explode(F.array(canonical, moved)).alias("named")).where(F.col("named") != "")
    named = F.replace("named", F.lit("&amp;"), F.lit("&"))
    origin = F.regexp_extract("source", _HOST, 0)
    folder = F.regexp_extract(url_path(F.col("source")), "(?s)^(.*/)?", 0)
    target = (
        F.when(named.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), named)
        .when(named.startswith("//"), F.concat(F.lit("http:"), named))
        .when(named.startswith("/"), F.concat(origin, named))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), named))
    )
    return links.select("source", target.alias("target"))


def _fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Per `address` with a rule: the longest one as `rule`, and its `verdict`; of equal ones, an allowing one."""
    host = F.regexp_extract("address", "^[^/?]*", 0)
    labels = F.sequence(F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(_MOST_LABELS)))
    domains = F.transform(labels, lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    by_domain = addresses.select("address", F.regexp_extract("address", r"^[^/?]*([^?]*)", 1).alias("path"), F.explode(domains).alias("domain"))
    parts = rules.select("rule", "verdict", F.regexp_extract("rule", "^[^/]*", 0).alias("domain"), F.regexp_extract("rule", "(?s)^[^/]*(.*)", 1).alias("start"))
    fitting = by_domain.join(parts, "domain").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("length"), (F.col("verdict") == ALLOW).alias("allows"), "rule", "verdict"))
    return fitting.groupBy("address").agg(best.alias("best")).select("address", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: `id_col`, `host`, `path`, `rule` (the one that fits, else null) and `verdict`.

    `rules` has a `rule` (host and start of the path) and a `verdict`, "allow" or "block"; `aliases` has
    `source` and `target` URLs of one page each (see `declared_aliases`). Without a rule, a page is blocked
    if an alias of it is, and allowed otherwise; so is a null URL and one without `://`, whose host and
    path are empty. Repeated rows stay, other columns are ignored.
    """
    links = aliases.select(_address(F.col("source")).alias("a"), _address(F.col("target")).alias("b")).where(F.col("a") != F.col("b"))
    groups = connected_components(links).checkpoint()
    judged = _fitting_rules(groups.select(F.col("node").alias("address")), rules)
    bad_groups = groups.join(judged.where(F.col("verdict") == BLOCK), groups["node"] == judged["address"]).select("component").distinct()
    tainted = groups.join(bad_groups, "component").select(F.col("node").alias("address"), F.lit(True).alias("tainted"))

    asked = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url")).withColumn("address", _address(F.col("url")))
    own = _fitting_rules(asked.select("address").where(F.col("address").isNotNull()).distinct(), rules)
    verdict = F.coalesce("verdict", F.when(F.col("tainted"), BLOCK), F.lit(ALLOW))
    found = asked.join(own, "address", "left").join(tainted, "address", "left")
    return found.select(F.col("id").alias(id_col), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", verdict.alias("verdict"))
