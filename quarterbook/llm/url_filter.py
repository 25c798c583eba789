"""Rule-based URL filtering in pure Spark SQL, using an inverted index to limit the rules evaluated per URL.

Each rule is indexed by the literal token of its pattern that occurs in the fewest input URLs. An equi-join on a URL's
tokens retrieves its candidate rules, and only their regular expressions are evaluated.

Patterns match against the *address*: the URL after its first ``://``, with the host ASCII-lowercased. ``*`` matches
any text, ``^`` matches one character other than an ASCII letter or digit, or either end of the address, and a leading
``||`` anchors to the start of the host or one of its parent domains. Everything else is a case-sensitive literal.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quarterbook.errors import RequestError
from quarterbook.functions.sql import ascii_lower, exprs, literal, text_array
from quarterbook.llm.documents import nest_input, unnest_input
from quarterbook.operators.skew import broadcast_if_small, join_lookup
from quarterbook.scratch import materialize

# Starter blocklist: gambling, adult content, pharmacy spam, advertising, link farms and pages without prose.
BLOCKED_PATTERNS = [
    *["^casino^", "^poker^", "^bets^", "^betting^", "^jackpot^"],
    *["^adult^", "^porn^", "^xxx^", "^escorts^"],
    *["^pills^", "^viagra^", "^no-prescription^"],
    *["||ads^", "||adserver^", "||tracker^", "||spam^", "^link-farm^"],
    *["/wp-admin/", "/wp-login.php^", "/cart^*add=", "/checkout/", "^replytocom="],
]
ALLOWED_PATTERNS = ["^adult-education^", "^adult-learning^"]

_ALPHANUMERIC = "A-Za-z0-9"
_TOKEN = literal(f"[{_ALPHANUMERIC}]+")
_WHOLE_TOKEN = literal(f"(?<![{_ALPHANUMERIC}*])[{_ALPHANUMERIC}]++(?![*])")
_SEPARATOR = literal(rf"(?:[^{_ALPHANUMERIC}]|\A|\z)")
_DOMAIN_START = literal(r"\A(?:[^/?#]*\.)?")
_TO_ESCAPE = literal(r"[\p{Punct}&&[^*^]]")
_ESCAPED = literal(r"\\$0")


def pattern_rules(
    spark: SparkSession, block: Iterable[str], allow: Iterable[str] = (), tier: int = 0
) -> DataFrame:
    """Build a rules DataFrame from pattern lists. For large lists, prefer reading files into the same three columns."""
    map_expr = f"map('block', {text_array(block)}, 'allow', {text_array(allow)})"
    actions_df = spark.range(1, numPartitions=1).selectExpr(
        f"explode({map_expr}) AS (action, patterns)"
    )
    return actions_df.selectExpr(
        "explode(patterns) AS pattern", "action", f"{tier} AS tier"
    )


def site_rules(
    spark: SparkSession, block: Iterable[str], allow: Iterable[str] = (), tier: int = 1
) -> DataFrame:
    """Rules like ``example.org/es/``. Each fits its host and all subdomains, on paths that start with its own."""
    return pattern_rules(
        spark, (f"||{site}" for site in block), (f"||{site}" for site in allow), tier
    )


def evaluate_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching rule's ``pattern`` and ``tier``, and ``verdict``.

    ``rules`` has ``pattern``, ``action`` (allow or block) and ``tier`` columns; a null or any other action raises
    ``RequestError``. Matching rules are ranked by highest tier, then longest pattern, then block over allow. Unmatched
    URLs are allowed. A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated and
    duplicate rows get the same result. Other columns pass through unless their name collides with an output column.
    """
    strip_scheme_expr = (
        "IF(contains(url, '://'), substring(url, instr(url, '://') + 3), '') AS rest"
    )
    host_expr = ascii_lower("regexp_extract(rest, '^[^/?#]*', 0)")
    parsed_df = nest_input(pages, strip_scheme_expr).selectExpr(
        "*", f"{host_expr} AS host", "regexp_extract(rest, '^[^/?#]*([^?#]*)') AS path"
    )
    parsed_df = parsed_df.selectExpr(
        "*", "host || substring(rest, length(host) + 1) AS address"
    )
    # Rules without a complete token are indexed by the empty token, so add it to every address.
    tokens_expr = f"explode(array_union(regexp_extract_all(address, {_TOKEN}, 0), array(''))) AS token"
    tokens_df = parsed_df.selectExpr("address", tokens_expr)
    index_df = broadcast_if_small(
        build_rule_index(rules, tokens_df), entries="1 + length(regex) div 8"
    )
    matches_df = tokens_df.join(index_df, "token").filter("address RLIKE regex")
    best_rules_df = matches_df.groupBy("address").agg(
        *exprs("max(struct(tier, length(pattern), action, pattern)) AS rule")
    )
    verdicts_df = join_lookup(parsed_df, best_rules_df, ["address"]).selectExpr(
        "*", "rule.pattern", "rule.tier", "coalesce(rule.action, 'allow') AS verdict"
    )
    return unnest_input(verdicts_df, ["host", "path", "pattern", "tier", "verdict"])


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex``, keyed by the rule's ``token`` that is least frequent in ``tokens``."""
    body_expr = "IF(startswith(pattern, '||'), substring(pattern, 3), pattern)"
    regex_expr = f"replace(replace(regexp_replace({body_expr}, {_TO_ESCAPE}, {_ESCAPED}), '*', '.*'), '^', {_SEPARATOR})"
    compiled_df = rules.selectExpr(
        "pattern",
        "action",
        "tier",
        f"'(?s)' || IF(startswith(pattern, '||'), {_DOMAIN_START}, '') || {regex_expr} AS regex",
        f"explode_outer(regexp_extract_all('*' || pattern || '*', {_WHOLE_TOKEN}, 0)) AS token",
    )
    candidates_df = materialize(compiled_df)
    if invalid_rule := candidates_df.filter(
        "pattern IS NULL OR tier IS NULL OR (action IN ('allow', 'block')) IS NOT TRUE"
    ).first():
        raise RequestError(
            f"not a rule: {invalid_rule.action} {invalid_rule.pattern} in tier {invalid_rule.tier}"
        )
    rule_tokens_df = broadcast_if_small(
        candidates_df.select("token"), entries="1 + length(token) div 8"
    )
    frequencies_df = candidates_df.join(
        tokens.join(rule_tokens_df, "token", "left_semi").groupBy("token").count(),
        "token",
        "left",
    )
    rarest_token_expr = (
        "coalesce(min_by(token, struct(coalesce(count, 0), token)), '') AS token"
    )
    return materialize(
        frequencies_df.groupBy("pattern", "action", "tier", "regex").agg(
            *exprs(rarest_token_expr)
        )
    )
