"""URL filters: host and path rules, then the reputation of hosts.

A host's share of bad pages is estimated from labelled pages. Few labels say little, so
the estimate is shrunk: the suffix (``com``) towards all pages, the registered domain
towards its suffix, the host towards its domain. How strongly is learnt from how much
the shares differ at each level (beta-binomial moments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import salted_join

# (verdict, host, path): a rule fits its host and all subdomains where the path begins so.
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
_LEVELS = ("host", "domain", "suffix", "everything")
# Second labels under which countries register names, as in co.uk or com.au.
SHARED_SECOND_LABELS = ["ac", "co", "com", "edu", "gov", "net", "org"]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as (rule, verdict), or null."""
    chain = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        chain = chain.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
    return chain


def _rolled_up(counts: DataFrame, level: int) -> DataFrame:
    """Sums of one level's counts for each parent, with the moments that show how they differ."""
    labelled = F.when(F.col("n") > 0, F.col("n"))
    return counts.groupBy(*_LEVELS[level + 1 :]).agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        F.count(labelled).alias("members"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("bad") * F.col("bad") / labelled).alias("spread"),
    )


def _strength(parents: DataFrame) -> Column:
    """Pseudo-labels that the parent's share is worth: high where its members are alike."""
    share = F.col("bad") / F.col("n")
    noise = share * (1 - share)
    free = F.col("members") - 1
    excess = F.sum(F.col("spread") - F.col("bad") * share - noise * free)
    room = F.sum(noise * (F.col("n") - F.col("squares") / F.col("n") - free))
    alike = F.least(F.greatest(F.coalesce(excess / F.when(room > 0, room), F.lit(0.0)), F.lit(1e-3)), F.lit(0.5))
    return 1 / alike - 1


def domain_parts(host: Column | str) -> tuple[Column, Column]:
    """The registered domain of a host, and its suffix: ``shop.example.co.uk`` gives ``example.co.uk`` and ``co.uk``."""
    names = F.split(host, r"\.")
    shared = (F.length(F.element_at(names, -1)) == 2) & F.try_element_at(names, F.lit(-2)).isin(SHARED_SECOND_LABELS)
    ending = lambda n: F.array_join(F.slice(names, -F.least(F.size(names), n), n), ".")
    return tuple(F.when(shared, ending(F.lit(n + 1))).otherwise(ending(F.lit(n))) for n in (2, 1))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, deviations: float = 1.64) -> DataFrame:
    """For each host: labelled pages, its expected share of bad pages and that share's lower bound.

    ``hosts`` has ``page_id`` and ``host``; ``outcomes`` has ``page_id`` and ``bad`` (0 or 1;
    null: no label). The bound lies ``deviations`` standard deviations of the posterior
    below its mean.
    """
    labelled = hosts.join(outcomes.groupBy("page_id").agg(F.max("bad").alias("bad")), "page_id", "left")
    domain, suffix = domain_parts("host")
    host = (
        labelled.groupBy("host")
        .agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", domain)
        .withColumn("suffix", suffix)
        .withColumn("everything", F.lit(""))
    )
    domain = _rolled_up(host, 0)
    suffix = _rolled_up(domain, 1)
    everything = _rolled_up(suffix, 2)
    levels = [t.where("n > 0").agg(_strength(t).alias("s"), F.lit(i).alias("level")) for i, t in enumerate((domain, suffix, everything))]
    root = everything.select((F.col("bad") / F.when(F.col("n") > 0, F.col("n"))).alias("s"), F.lit(3).alias("level"))
    fitted = {r.level: r.s for r in levels[0].union(levels[1]).union(levels[2]).union(root).collect()}
    worth = [fitted.get(i) or 1.0 for i in range(3)]

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    suffix = suffix.select("suffix", shrunk(F.lit(fitted.get(3) or 0.0), worth[2]).alias("suffix_share"))
    domain = salted_join(domain.select("domain", "suffix", "n", "bad"), suffix, "suffix", "domain")
    domain = domain.select("domain", shrunk(F.col("suffix_share"), worth[1]).alias("domain_share"))
    host = salted_join(host.select("host", "domain", "n", "bad"), domain, "domain", "host")
    mean = shrunk(F.col("domain_share"), worth[0])
    return host.select("host", "n", mean.alias("bad_share")).withColumn(
        "lower_bound",
        F.greatest(F.lit(0.0), F.col("bad_share") - deviations * F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("n") + worth[0] + 1))),
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[tuple[str, str, str]] = DEFAULT_RULES,
    most_bad: float = 0.5,
) -> DataFrame:
    """Allows or blocks every page by its url.

    The longest fitting rule decides. Without one, a page is blocked if its host's share
    of bad pages is above ``most_bad`` even at the posterior's lower bound. Returns
    ``page_id, host, path, rule`` (null without one)``, verdict, bad_share, lower_bound``.
    Repeated page ids keep a row each; other input columns are not read.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    known = host_reputation(parsed.select("page_id", "host"), outcomes.select("page_id", "bad"))
    judged = salted_join(parsed, known.drop("n"), "host", "page_id").withColumn("_match", matching_rule(rules))
    by_host = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("_match.rule").alias("rule"),
        F.coalesce("_match.verdict", by_host).alias("verdict"), "bad_share", "lower_bound",
    )
