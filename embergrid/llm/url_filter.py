"""URL filtering with nested allow and block rules on host and path, using built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embergrid.llm import addresses
from embergrid.llm.prefix_sweep import with_matching_prefixes
from embergrid.scaling.workspace import materialise

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``host``, ``path``, the best matching ``rule`` and ``verdict`` for each (``page_id``, ``url``) row.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest combined host and path takes precedence; ties prefer the
    longer host, then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule with a
    null path matches every path; rules without a host or a known verdict are ignored. Null and
    duplicate ids are preserved. Empty input returns an empty result.

    There is no limit on the number of rules. A prefix sweep over reversed hosts finds the rule domains
    that match each URL, and a second finds the longest matching path prefix within each domain.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url, host = F.col("url"), F.col("host")
    rules = rules.filter((host != "") & F.col("verdict").isin(*VERDICTS)).select(
        addresses.reverse_host(host).alias("domain"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        addresses.url_host(url).alias("host"),
        addresses.url_path(url).alias("path"),
    )
    host_matches = with_matching_prefixes(
        materialise(urls).withColumn("key", addresses.reverse_host(host)),
        rules.select(F.col("domain").alias("key"), F.lit("").alias("tag")),
    )
    domains = F.transform("stack", lambda entry: F.left("key", entry["length"]))
    url_domains = materialise(
        host_matches.select(*urls.columns, F.explode_outer(domains).alias("domain"))
    )

    # Hosts cannot contain a slash, so one domain's keys are never a prefix of another's.
    path_key = F.concat("domain", F.lit("/"), "path").alias("key")
    path_matches = with_matching_prefixes(
        url_domains.filter(F.isnotnull("domain")).select("*", path_key),
        rules.select(path_key, F.col("verdict").alias("tag")),
    )
    longest_match = F.try_element_at("stack", F.lit(-1))
    host_length = F.length("domain") - 1
    rule = F.concat(
        F.right(host, host_length),
        F.left("path", longest_match["length"] - host_length - 2),
    )
    candidate = F.struct(
        longest_match["length"],
        host_length,
        longest_match["tag"].alias("verdict"),
        rule.alias("rule"),
    )
    return (
        path_matches.groupBy(*urls.columns)
        .agg(F.max(F.when(longest_match.isNotNull(), candidate)).alias("best"))
        .unionByName(
            url_domains.filter(F.isnull("domain")).drop("domain"),
            allowMissingColumns=True,
        )
        .withColumn("verdict", F.coalesce("best.verdict", F.lit(default)))
        .select("page_id", "host", "path", "best.rule", "verdict")
    )
