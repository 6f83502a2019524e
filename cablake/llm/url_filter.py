"""URL filtering with redirect equivalence.

Rules name a host and a path prefix and allow or block what they fit. A URL
that no rule fits takes the decision of its aliases: the URLs connected to it
by redirects and canonical links. If an alias is explicitly allowed, so is the
URL; else it is blocked if an alias is; else it is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.components import connected_components
from cablake.llm.workspace import Workspace
from cablake.operators.joins import checked_broadcast

# After the first "://": the host ends at a slash, question mark or hash sign, the path at the latter two.
_HOST = r"^.*?://([^/?#]*)"
_PATH = r"^.*?://[^/?#]*([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty for NULL and for text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)" + _HOST, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL; empty for NULL and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)" + _PATH, 1), F.lit(""))


def _without_dots(path: Column) -> Column:
    """A path that begins with a slash, with ``.`` and ``..`` resolved."""

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == ".", done).when(part == "..", up).otherwise(F.concat(done, F.array(part)))

    parts = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    whole = F.array_join(F.aggregate(parts, F.expr("cast(array() AS array<string>)"), step), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), whole).otherwise(path)


def resolved(target: Column, url: Column) -> Column:
    """A link's target as a full URL, as seen from the page at ``url``; as written if that has no ``://``."""
    target = F.regexp_replace(target, "(?i)&(amp|#38|#x26);", "&")
    root, path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0), url_path(url)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, "(?s)^.*/", 0), F.lit("")), F.lit("/"))
    way, rest = F.regexp_extract(target, "^[^?#]*", 0), F.regexp_extract(target, "[?#].*$", 0)
    return (
        F.when((root == "") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, "(?s)^(.*?:)//", 1), target))
        .when(target.startswith("#"), url)
        .when(target.startswith("?"), F.concat(root, path, target))
        .otherwise(F.concat(root, _without_dots(F.when(way.startswith("/"), way).otherwise(F.concat(folder, way))), rest))
    )


def page_aliases(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page's URL to its canonical link and to the target of its meta refresh.

    Relative targets are resolved against the page's URL.
    """
    html, url = F.col("html"), F.col("url")
    value = r"""\s*=\s*["']?([^"'\s>]+)"""
    tag = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"(?i)\bhref" + value, 1)
    tag = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    refresh = F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    found = pages.where("html IS NOT NULL AND url IS NOT NULL").select(
        url.alias("a"), F.explode(F.array(canonical, refresh)).alias("target")
    )
    return found.where("target <> ''").select("a", resolved(F.col("target"), F.col("a")).alias("b")).where("a <> b")


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the ``rule`` and ``action`` that decide them, NULL if none fits.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and
    every subdomain of it if the URL's path starts with the rule's path. The
    longest rule wins; between equals, the one that allows.
    """
    rules = rules.select(
        F.col("host").alias("suffix"),
        F.col("path").alias("prefix"),
        "action",
        F.concat("host", "path").alias("rule"),
    )
    # Only suffixes with as many labels as some rule's host can match, and hosts can have very many.
    counts = rules.select(F.regexp_count("suffix", F.lit(r"\.")) + 1).distinct().collect()
    labels = F.regexp_count("host", F.lit(r"\.")) + 1
    suffixes = F.array_compact(F.array(*(F.when(labels >= k, F.substring_index("host", ".", -k)) for (k,) in counts)))
    fits = (
        urls.withColumn("suffix", F.explode(suffixes))
        .join(checked_broadcast(rules), "suffix")
        .where(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("length"), (F.col("action") == "allow").alias("allows"), "rule", "action")).alias("best"))
    )
    return urls.join(fits, "url", "left").select("url", "host", "path", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``aliases`` links URLs (``a``, ``b``) by redirects and canonical links; URLs
    that are on no page pass decisions on too. Every row of ``pages`` is kept,
    repeated ones included. A NULL URL, or one without ``://``, has empty host
    and path, fits no rule and is allowed unless an alias decides otherwise.
    """
    work = Workspace(pages.sparkSession, "url_filter")
    aliases = work.save(aliases.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL"))
    known = pages.select("url").where("url IS NOT NULL")
    known = known.unionByName(aliases.select(F.col("a").alias("url"))).unionByName(aliases.select(F.col("b").alias("url")))
    parts = known.distinct().select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = work.save(matching_rules(parts, rules))
    groups = connected_components(aliases, work)
    groups = work.save(groups.select(F.col("node").alias("url"), "component"))
    decided = groups.join(judged.where("action IS NOT NULL"), "url").groupBy("component")
    decided = work.save(decided.agg(F.min("action").alias("from_alias")))  # "allow" sorts before "block"
    inherited = groups.join(decided, "component").select("url", "from_alias")
    verdict = F.coalesce("action", "from_alias", F.lit("allow")).alias("verdict")
    verdicts = work.save(judged.join(inherited, "url", "left").select("url", "host", "path", "rule", verdict))
    columns = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.join(verdicts, pages.url == verdicts.url, "left").select(
        *columns,
        F.coalesce(verdicts.host, F.lit("")).alias("host"),
        F.coalesce(verdicts.path, F.lit("")).alias("path"),
        verdicts.rule,
        F.coalesce(verdicts.verdict, F.lit("allow")).alias("verdict"),
    )
