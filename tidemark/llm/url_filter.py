"""Judge page addresses by rules for hosts and paths and by a list of blocked addresses.

The list may be long.  A blocked Bloom filter of it is small enough to send to
every task.  Addresses the filter rejects are certainly not listed; the few others go
to an exact join, which removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bloom import with_possible
from tidemark.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Judges a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Whole words in host names that mark unwanted sites: gambling, pharmacy and advertising.
UNWANTED_HOSTS = ("casino", "bets", "pills", "ads")


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, query, fragment, ``www.`` or closing slash."""
    return F.concat(F.regexp_replace(host, r"^www\.|:(80|443)$", ""), F.regexp_replace(path, "/+$", ""))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row of ``pages``.

    The longest fitting rule decides (ties: the first given).  Without one, an address in ``listed``
    (column ``address``, canonical; nulls and repeats do not matter) is blocked, any other allowed.  A null or malformed
    url has an empty host and path and is allowed.
    """
    listed = listed.select(F.col("address").alias("_address")).where(F.col("_address").isNotNull()).distinct()
    host, path = F.col("host"), F.col("path")
    fitting, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fitting = F.when(fits, rule.name).otherwise(fitting)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.select("*", fitting.alias("rule"), verdict.alias("_ruled"), canonical(host, path).alias("_address"))

    probed = with_possible(judged, "_address", listed)
    probed = probed.withColumn("_possible", F.col("_possible") & F.col("_ruled").isNull())

    columns = ["page_id", "host", "path", "rule"]
    passed = probed.where(~F.col("_possible")).select(*columns, F.coalesce("_ruled", F.lit("allow")).alias("verdict"))
    exact = probed.where("_possible").join(listed.withColumn("_listed", F.lit(True)), "_address", "left")
    exact = exact.select(*columns, F.when(F.col("_listed"), "block").otherwise("allow").alias("verdict"))
    return passed.unionByName(exact)


def unwanted_addresses(pages: DataFrame) -> DataFrame:
    """The canonical addresses among ``pages`` whose host name has one of ``UNWANTED_HOSTS`` between dots or hyphens."""
    host = host_of(F.col("url"))
    unwanted = pages.where(host.rlike(rf"(^|[.-])({'|'.join(UNWANTED_HOSTS)})([.:-]|$)"))
    return unwanted.select(canonical(host, path_of(F.col("url"))).alias("address")).distinct()


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every crawled page: by rule, else blocked if its address is on the unwanted sites' list."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, unwanted_addresses(pages))
