"""Judge page addresses by rules and, where no rule fits, by the host's reputation.

A host's reputation is the share of bad pages among its labelled ones. Few
labels say little, so the share is shrunk: each level of names (suffix,
registered domain, host) has a beta prior centred on the level above, whose
weight is estimated from how much the names of the level differ. A host is
blocked when even the lower bound of its posterior share is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.storage import stored
from shoptrail.llm.tables import ascii_lower

#: Verdict, host and the start of the path.
Rule = tuple[str, str, str]

#: Suffixes of several labels under which anyone can register a name; every last label is one as well.
SUFFIXES = tuple(f"{second}.{last}" for last, seconds in {
    "ar": "com org", "au": "com net org edu gov id", "br": "com net org gov", "cn": "com net org edu gov", "hk": "com org", "id": "co or ac",
    "il": "co org ac", "in": "co net org ac gov", "jp": "co ne or ac go", "kr": "co or ac go", "mx": "com org gob", "my": "com org",
    "nz": "co net org ac govt", "pl": "com net org", "sg": "com org edu", "th": "co or ac", "tr": "com org edu gov", "tw": "com org edu",
    "ua": "com org", "uk": "co org ac gov me ltd", "za": "co org ac"}.items() for second in seconds.split())


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers the address, as ``struct(verdict, rule)``; NULL if none does.

    A rule covers its host and all subdomains where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    found = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                    F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule"))) for verdict, h, p in longest_first]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,rule:string>")


def _last_labels(name: Column, suffixes: Sequence[str], more: int) -> Column:
    """The longest of the suffixes that the name ends in, else its last label, with ``more`` labels before it."""
    sizes = sorted({s.count(".") + 1 for s in suffixes}, reverse=True)
    found = [F.when(F.substring_index(name, ".", -n).isin([s for s in suffixes if s.count(".") + 1 == n]),
                    F.substring_index(name, ".", -n - more)) for n in sizes]
    return F.coalesce(*found, F.substring_index(name, ".", -1 - more))


def _shrunk(names: DataFrame, level: str, above: Column) -> DataFrame:
    """Add the posterior ``{level}_bad``, ``{level}_good`` of each name, given the expected share ``above``.

    The prior's weight comes from the intra-name correlation of outcomes, by
    the method of moments over all names of the level.
    """
    with_mean = names.withColumn("mean", above)
    spread = F.col("mean") * (1 - F.col("mean"))
    excess = F.sum(F.pow(F.col("bad") - F.col("labelled") * F.col("mean"), 2) - F.col("labelled") * spread)
    room = F.sum(F.col("labelled") * (F.col("labelled") - 1) * spread)
    share = F.least(F.greatest(F.coalesce(F.try_divide(excess, room), F.lit(0.5)), F.lit(0.001)), F.lit(0.999))
    weight = with_mean.agg((1 / share - 1).alias("weight"))
    return with_mean.crossJoin(F.broadcast(weight)).withColumns({
        f"{level}_bad": F.col("weight") * F.col("mean") + F.col("bad"),
        f"{level}_good": F.col("weight") * (1 - F.col("mean")) + F.col("labelled") - F.col("bad"),
    }).drop("mean", "weight")


def host_reputation(pages: DataFrame, outcomes: DataFrame, deviations: float = 1.645, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """One row for each host of ``pages`` (page_id, url): ``host``, ``bad_share`` and its lower bound ``bad_bound``.

    ``outcomes`` holds ``page_id, bad`` (boolean) for the labelled pages. The
    bound lies ``deviations`` standard deviations below the posterior mean.
    Hosts without labels have their domain's share, with a wide margin. A domain
    is one label and a suffix: one of ``suffixes`` or a last label.
    """
    label = outcomes.where("page_id is not null and bad is not null").groupBy("page_id").agg(F.max("bad").alias("bad"))
    host = url_host(F.col("url"))
    name = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$|\.$", "")
    domain, suffix = _last_labels(name, suffixes, 1), _last_labels(name, suffixes, 0)
    # Each level is estimated from this table, so it is written once instead of being counted for each.
    hosts = stored(
        pages.select("page_id", host.alias("host")).join(label, "page_id", "left").groupBy("host")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumn("domain", domain).withColumn("suffix", suffix), "hosts")
    total = lambda *by: hosts.groupBy(*by).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    mean = lambda level: F.col(f"{level}_bad") / (F.col(f"{level}_bad") + F.col(f"{level}_good"))
    overall = total().select(((F.coalesce("bad", F.lit(0)) + 0.5) / (F.coalesce("labelled", F.lit(0)) + 1)).alias("overall"))
    endings = _shrunk(total("suffix").crossJoin(F.broadcast(overall)), "suffix", F.col("overall"))
    domains = _shrunk(total("domain", "suffix").join(endings.select("suffix", mean("suffix").alias("above")), "suffix"),
                      "domain", F.col("above"))
    judged = _shrunk(hosts.join(domains.select("domain", "suffix", mean("domain").alias("above")), ["domain", "suffix"]),
                     "host", F.col("above"))
    weight = F.col("host_bad") + F.col("host_good")
    deviation = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (weight + 1))
    return judged.withColumn("bad_share", mean("host")).select(
        "host", "bad_share", F.greatest(F.col("bad_share") - deviations * deviation, F.lit(0.0)).alias("bad_bound"))


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], max_bad: float = 0.5,
                suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url), with ``host, path, rule, verdict, bad_share, bad_bound``.

    ``verdict`` is the rule's; without a rule it is ``block`` where the host's
    ``bad_bound`` is above ``max_bad``, else ``allow``. A NULL address has an
    empty host and path, and is judged like any other host.
    """
    found = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = found.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bad_bound") > max_bad, "block").otherwise("allow")
    return known.join(host_reputation(pages, outcomes, suffixes=suffixes), "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", own).alias("verdict"), "bad_share", "bad_bound")
