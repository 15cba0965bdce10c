"""Filter URLs against allowlist and blocklist rules using only Spark SQL.

Each rule is compiled to a regex and indexed by the rarest literal token that any matching URL must contain. URLs are
joined to rules on their tokens and only those candidates are evaluated, so cost is nearly independent of list size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from graftwood.functions.names import unused_column_name
from graftwood.operators.lookups import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TOKEN_SEPARATOR = "[^a-z0-9]+"
# Added once to every URL's tokens. Rules without a literal token are indexed under it.
_MATCH_ALL_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``action`` and ``rule``, where a rule is a host and a path prefix, e.g. ``example.org/en/``.

    A rule matches the host and all its subdomains. Paths are case-sensitive. Site rules override pattern rules.
    """
    host = _ascii_lower(regexp_extract("rule", "^[^/]*", 0))
    path = regexp_extract("rule", "(?s)/.*", 0)
    path_regex = when(path == "", lit(r"(?:/|\z)")).otherwise(
        _escape_regex(path, r"\p{Punct}")
    )
    regex = concat(lit(r"^(?:[^/]*\.)?"), _escape_regex(host, r"\p{Punct}"), path_regex)
    # The path is a prefix match, so a token at its very end may be incomplete.
    return _compile_rules(
        rules,
        True,
        regex,
        _extract_complete_tokens(concat(host, lit("/"), _ascii_lower(path), lit("*"))),
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``action`` and ``rule``, where a rule is an Adblock-style filter pattern.

    A pattern matches anywhere in a URL, ignoring ASCII case. ``*`` matches any text and ``^`` a separator or the end.
    A leading ``||`` anchors to the start of any host label, and a leading or trailing ``|`` to that end of the URL.
    """
    rule = _ascii_lower(col("rule"))
    body = regexp_replace(rule, r"^\|\|?|\|\z", "")
    start_anchor = when(rule.startswith("||"), r"^[^/?#]*://(?:[^/?#]*\.)?").when(
        rule.startswith("|"), "^"
    )
    end_anchor = when(rule.endswith("|"), r"\z")
    body_regex = replace(
        _escape_regex(body, r"[\p{Punct}&&[^*^]]"), lit("*"), lit(".*")
    )
    body_regex = replace(body_regex, lit("^"), lit(r"(?:[^a-z0-9_.%-]|\z)"))
    wildcard_pattern = concat_ws(
        "", when(start_anchor.isNull(), "*"), body, when(end_anchor.isNull(), "*")
    )
    return _compile_rules(
        rules,
        False,
        concat_ws("", lit("(?si)"), start_anchor, body_regex, end_anchor),
        _extract_complete_tokens(wildcard_pattern),
    )


def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Assign each compiled rule its index ``token``: the least frequent in ``urls``, or the longest on a tie."""
    rule_tokens = rules.withColumn("token", explode_outer("tokens")).drop("tokens")
    url_tokens = urls.select(explode(_tokens(col("url"))).alias("token"))
    token_counts = (
        join_lookup(
            url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        join_lookup(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "action", "is_site", "regex")
        .agg(coalesce(F.min(sort_key)["token"], lit(_MATCH_ALL_TOKEN)).alias("token"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, ``url``, ``host``, ``path``, highest-precedence matching ``rule`` or null, and ``verdict``.

    ``rules`` must be compiled. Precedence goes to site rules over patterns, then the longer rule, then block over
    allow, then the lexicographically last. The verdict is ``default`` if no rule matches or if the URL is null, in
    which case host and path are empty. Null ids and duplicate rows are preserved, and other columns are ignored. URLs
    are never truncated for matching.
    """
    urls = pages.select(col(id_col).alias("page_id"), col(url_col).alias("url"))
    url = col("url")
    # The null token joins to no rule and represents the input row. The partition id prevents skew from duplicate rows.
    url_tokens = urls.withColumn("partition", spark_partition_id()).select(
        "*",
        concat(extract_host(url), extract_path(url)).alias("site"),
        explode(concat(_tokens(url), array(lit(_MATCH_ALL_TOKEN), lit(None)))).alias(
            "token"
        ),
    )
    is_sentinel = col("token").isNull()
    is_match = regexp_like(
        when(col("is_site"), col("site")).otherwise(url), col("regex")
    )
    precedence = struct(
        "is_site", length("rule"), col("action") == BLOCK, "rule", "action"
    )
    return (
        join_lookup(url_tokens, index_rules(rules, urls), ["token"], "left")
        .filter(is_sentinel | col("regex").isNotNull() & is_match)
        .groupBy("page_id", "url", "partition")
        .agg(
            F.max(when(~is_sentinel, precedence)).alias("match"),
            count_if(is_sentinel).alias("rows"),
        )
        .withColumn("copy", explode(sequence(lit(1), "rows")))
        .select(
            col("page_id").alias(id_col),
            "url",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            "match.rule",
            coalesce("match.action", lit(default)).alias("verdict"),
        )
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Return the rows whose URL is allowed by :func:`apply_url_rules`, preserving all columns."""
    join_key = unused_column_name("url", pages)
    urls = pages.select(lit(0).alias("page_id"), col(url_col).alias("url")).distinct()
    blocked = (
        apply_url_rules(urls, rules, default)
        .filter(col("verdict") == BLOCK)
        .select(col("url").alias(join_key))
    )
    return join_lookup(
        pages.withColumn(join_key, col(url_col)), blocked, [join_key], "left_anti"
    ).drop(join_key)


def _compile_rules(
    rules: DataFrame, is_site: bool, regex: Column, tokens: Column
) -> DataFrame:
    """Build the compiled rule columns, skipping null and empty rules. An unknown action raises an error."""
    action_error = raise_error(
        concat(lit(f"The action must be {ALLOW} or {BLOCK} in the rule "), "rule")
    )
    return rules.filter(col("rule") != "").select(
        "rule",
        when(col("action").isin(ALLOW, BLOCK), col("action"))
        .otherwise(action_error)
        .alias("action"),
        lit(is_site).alias("is_site"),
        regex.alias("regex"),
        tokens.alias("tokens"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column, char_class: str) -> Column:
    return regexp_replace(text, char_class, r"\\$0")


def _tokens(text: Column) -> Column:
    return array_distinct(
        array_remove(split(_ascii_lower(coalesce(text, lit(""))), _TOKEN_SEPARATOR), "")
    )


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the tokens of a pattern that are not adjacent to a ``*`` wildcard."""
    return _tokens(regexp_replace(pattern, r"[a-z0-9]*\*[a-z0-9]*", " "))
