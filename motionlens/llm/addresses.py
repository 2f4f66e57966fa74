"""Verdicts on web pages by allow and block rules, carried over to the pages' aliases.

A redirect or a canonical link says that two addresses are one page. Pages joined by such links, directly or through
others, form a component; a page that no rule names takes the verdict of its component. An explicit allow goes before
an explicit block: within a component as soon as one address is allowed, and for a single page its own rule before
those of its aliases. Everything is done in column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.llm.components import components
from motionlens.llm.stages import Scratch

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULES = 1_000  # rules are written into the plan

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are passed over, so that tags inside them do not count.
_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\b[^>]*>)"
_CANONICAL = r"(?i)\brel\s*=\s*[\"']?[^\"'>]*\bcanonical\b"
_REFRESH = r"(?i)\bhttp-equiv\s*=\s*[\"']?\s*refresh\b"
_HREF = r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'>\s]+)"
_REFRESH_URL = r"(?i)\burl\s*=\s*[\"']?\s*([^\"'>\s]+)"


def host(url: Column) -> Column:
    """What follows the first `://`, up to `/`, `?` or `#`, with A-Z as small letters; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def address(url: Column) -> Column:
    """Host, path and query: what tells one page from another. Null for a url without `://`."""
    place = F.regexp_extract(url, _URL, 2)
    found = F.concat(host(url), F.when(place == "", "/").otherwise(place), F.regexp_extract(url, _URL, 3))
    return F.when(url.contains("://"), found)


def target(url: Column, link: Column) -> Column:
    """The address that `link`, as written on the page `url`, leads to. Null where it leads to no page (an empty or
    `mailto:` link, say) and for links through `./` or `../`."""
    link = F.replace(F.regexp_replace(link, r"(?s)#.*", ""), F.lit("&amp;"), F.lit("&"))
    folder = F.regexp_replace(F.concat(path(url), F.when(path(url) == "", "/").otherwise("")), r"[^/]*\z", "")
    return (
        F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), address(link))
        .when(link.startswith("//"), address(F.concat(F.lit("http:"), link)))
        .when((link == "") | link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:|(?:\A|/)\.\.?(?:/|\z)"), None)
        .when(link.startswith("/"), F.concat(host(url), link))
        .when(link.startswith("?"), F.concat(host(url), path(url), link))
        .otherwise(F.concat(host(url), folder, link))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b): the address of each page of `pages` (url, html) with those its canonical links and refresh redirects name."""
    tags = F.explode(F.regexp_extract_all("html", F.lit(_TAGS), F.lit(1))).alias("tag")
    tags = pages.where(F.col("url").contains("://")).select("url", tags).where("tag != ''")
    tag = F.col("tag")
    link = F.when(tag.rlike(_CANONICAL), F.regexp_extract(tag, _HREF, 1)).when(tag.rlike(_REFRESH), F.regexp_extract(tag, _REFRESH_URL, 1))
    found = tags.select("url", link.alias("link")).where("link != ''")
    return found.select(address(F.col("url")).alias("a"), target(F.col("url"), F.col("link")).alias("b")).dropna()


def first_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. A rule (verdict, host, path) fits its host and all
    subdomains where the page's path starts with the rule's. Of rules equally long, the one with the longer host
    stands, then allow before block."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r[0] != "allow"))
    known = F.array(*(F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for v, h, p in ordered))
    inside = lambda r: (host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))
    fit = F.get(F.filter(known, lambda r: inside(r) & path.startswith(r["path"])), F.lit(0))
    return F.when(fit.isNotNull(), F.struct(F.concat(fit["host"], fit["path"]).alias("rule"), fit["verdict"].alias("verdict")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages` (page_id, url, html).

    `rules` lists (verdict, host, path) with verdict 'allow' or 'block'. Links come from the pages' own canonical and
    refresh tags and from `redirects` (source, target; both urls), such as a crawler's log; an address need not be
    among the pages to pass a verdict on. Pages that neither a rule nor an alias decides are allowed. A null url has an
    empty host and path and no aliases; null or empty html has no links. Repeated rows are returned as often as they
    occur, an empty table gives no rows, other columns are ignored, and html of any length is read whole.
    """
    scratch = Scratch(pages, "addresses")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")).dropna())
    members = components(links, scratch)
    url = F.concat(F.lit("http://"), "node")
    ruled = members.withColumn("own", first_rule(host(url), path(url), rules)["verdict"])
    # 'allow' sorts before 'block'; null where no address of the component has a rule.
    decided = ruled.groupBy("root").agg(F.min("own").alias("alias_verdict")).dropna()
    aliases = members.join(decided, "root").select(F.col("node").alias("address"), "alias_verdict")

    found = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), address(F.col("url")).alias("address"))
    found = found.withColumn("own", first_rule(F.col("host"), F.col("path"), rules)).join(aliases, "address", "left")
    verdict = F.coalesce("own.verdict", "alias_verdict", F.lit("allow")).alias("verdict")
    return found.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict)
