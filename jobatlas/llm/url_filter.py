"""Apply allow and block rules to URLs and propagate them to aliases through redirects and canonical links."""

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from jobatlas.llm.columns import ascii_lower
from jobatlas.operators.components import find_component_roots
from jobatlas.operators.groups import join_lookup, join_salted, with_group_aggregates
from jobatlas.sources.storage import materialize
from jobatlas.workers import ship_library

RULE_SCHEMA = "host string, path string, verdict string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"&(?:utm_[a-z]+|gclid|fbclid|msclkid)=[^&]*"
# Comments and scripts are matched only to skip them.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of `pages` (page_id, url, html) using `rules` (host, path, verdict).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match wins, and allow wins ties. An unmatched URL inherits its verdict from its aliases: all URLs
    connected to it by canonical links, meta refresh tags, `redirects` (url, target) or the same
    normalized form, whether or not they are in `pages`. It is blocked if a rule blocks one of them
    and no rule allows any.

    Returns one row per row of `pages`, with page_id, url, host, path, rule, verdict, alias_group (the
    group's minimum normalized URL) and blocked_alias (the URL from which a block was inherited).
    A null URL or one without `://` has an empty host and path and no aliases, and is allowed. Null
    HTML has no links. A rule with a null path matches all paths, and one without a host or a known
    verdict is ignored. Extra columns are ignored, and empty inputs are supported.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links)
    urls = pages.select("url").union(links.select(explode(array("url", "target"))))
    distinct_urls = materialize(urls.filter(col("url").contains("://")).distinct())
    verdicts = _propagate_verdicts(
        distinct_urls.join(_match_longest_rules(distinct_urls, rules), "url", "left"),
        links,
    )

    url = col("url")
    return join_salted(
        pages.select("page_id", "url"), verdicts, "url", "page_id"
    ).select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce("verdict", lit("allow")).alias("verdict"),
        "alias_group",
        "blocked_alias",
    )


def extract_host(url: Column) -> Column:
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, `www.`, port 80 or 443, trailing slash, tracking parameters and fragment from a URL."""
    host = regexp_replace(extract_host(url), r"^www\.|:(?:80|443)\z", "")
    query = regexp_replace(concat(lit("&"), _part(url, 3)), _TRACKING_PARAM_PATTERN, "")
    clean_query = nullif(substr(query, lit(2)), lit(""))
    return when(
        host != "",
        concat_ws(
            "?",
            concat(host, regexp_replace(extract_path(url), r"/\z", "")),
            clean_query,
        ),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return `url` and the absolute `target` (null if malformed) for each canonical link and meta refresh tag."""
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_link_target, urls.to_pylist(), tags.to_pylist()), pa.string()
        )

    tag_matches = regexp_extract_all("html", lit(_LINK_TAG_PATTERN), 1)
    tags = pages.filter(col("url").isNotNull()).select(
        "url", explode(tag_matches).alias("tag")
    )
    candidate_tags = tags.filter(col("tag").rlike("(?i)canonical|refresh"))
    return candidate_tags.select(
        "url", resolve_targets(make_valid_utf8("url"), "tag").alias("target")
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _resolve_link_target(url: str, tag: str) -> str | None:
    attrs = {
        name.lower(): html.unescape("".join(value_groups)).strip()
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(tag)
    }
    target = None
    if "canonical" in attrs.get("rel", "").lower().split():
        target = attrs.get("href")
    elif attrs.get("http-equiv", "").lower() == "refresh" and (
        refresh_match := _META_REFRESH_PATTERN.match(attrs.get("content", ""))
    ):
        target = refresh_match[1]
    try:
        return urljoin(url, target) if target else None
    except ValueError:
        return None


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `url`, `rule` and `allows` for each URL's longest matching rule, omitting unmatched URLs.

    Both steps are equi-joins, so a long blocklist costs no more per URL than a short one: first join on
    each domain suffix to get its rules' path lengths, then on the path prefixes of those lengths.
    """
    join_key = struct(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    )
    valid_rules = valid_rules.select(
        join_key.alias("key"), (col("verdict") == "allow").alias("allows")
    )
    prefix_lengths = valid_rules.groupBy("key.domain").agg(
        collect_set(F.length("key.prefix")).alias("lengths")
    )
    max_labels = (
        valid_rules.agg(F.max(size(split("key.domain", r"\.")))).first()[0] or 1
    )

    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = array(
        *[
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        ]
    )
    url_domains = parsed_urls.withColumn("domain", explode(array_distinct(domains)))
    domain_matches = join_lookup(
        url_domains, materialize(prefix_lengths), "domain", spread_by="url"
    )
    prefixes = transform("lengths", lambda length: left("path", length))
    url_keys = domain_matches.withColumn("prefix", explode(prefixes)).select(
        "url", struct("domain", "prefix").alias("key")
    )

    rule = concat("key.domain", "key.prefix").alias("rule")
    longest_match = F.max(struct(F.length(rule), "allows", rule)).alias("best")
    rule_matches = join_lookup(url_keys, valid_rules, "key", spread_by="url")
    return (
        rule_matches.groupBy("url")
        .agg(longest_match)
        .select("url", "best.rule", "best.allows")
    )


def _propagate_verdicts(urls_with_rules: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each URL the verdict of its matching rule, falling back to that of its alias group."""
    url = col("url")
    target = col("target")
    allows = col("allows")
    edges = links.select(
        normalize_url(url).alias("one"),
        normalize_url(target).alias("other"),
        extract_host(target).alias("site"),
    )
    roots = find_component_roots(edges, "one", "other", "site")
    members = join_salted(
        materialize(urls_with_rules.withColumn("node", normalize_url(url))),
        roots,
        "node",
        "url",
    )
    grouped = with_group_aggregates(
        members.select(
            "url", "rule", "allows", coalesce("root", "node").alias("alias_group")
        ),
        "alias_group",
        "url",
        any_allowed=(F.max, allows),
        first_blocked=(F.min, when(~allows, url)),
    )
    blocked_alias = when(allows.isNull() & ~col("any_allowed"), col("first_blocked"))
    verdict = when(~allows | blocked_alias.isNotNull(), "block").otherwise("allow")
    return grouped.select(
        "url",
        "rule",
        verdict.alias("verdict"),
        "alias_group",
        blocked_alias.alias("blocked_alias"),
    )
