"""Find licence notices in texts by ordered signature rules.

Texts without any keyword of a notice cost one search. The others are read in
blocks of words, and each rule's pattern runs only where one of the rule's own
keywords occurs. Of overlapping detections, one inside another gives way to it unless it
is better evidence.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.license_rules import Rule, default_rules, gate
from shoptrail.llm.tables import ascii_lower

#: Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Evidence of priority 1 to 3 as a score.
SCORES = (0.5, 0.8, 0.95)

#: Words that start in a block, and words read on either side of it; no pattern spans more than ``MARGIN`` words.
BLOCK, MARGIN = 512, 48

_RULE = "array<struct<id:int,label:string,priority:int,keywords:array<string>,pattern:string>>"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _rule_table(rules: Sequence[Rule]) -> Column:
    whole = r"(?<!\S){}(?!\S)"
    rows = [{"id": i, "label": r.label, "priority": r.priority, "keywords": r.keywords.split("|"), "pattern": whole.format(r.pattern)}
            for i, r in enumerate(rules)]
    return F.from_json(F.lit(json.dumps(rows)), _RULE)


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(text: Column, pattern: Column) -> Column:
    """First word and the word after the last, for each match in a text of words with single blanks."""
    pairs = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, hit: F.struct(_blanks(gap).alias("gap"), _blanks(hit).alias("hit")))
    none = F.array().cast("array<struct<start:int,stop:int>>")
    walk = F.aggregate(
        F.filter(pairs, lambda p: p["hit"].isNotNull()),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, p: F.struct(
            (acc["at"] + p["gap"] + p["hit"]).alias("at"),
            F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + p["gap"]).alias("start"), (acc["at"] + p["gap"] + p["hit"] + 1).alias("stop")))).alias("found")))
    return walk["found"]


def _detections(block: Column, rules: Column) -> Column:
    """All matches in a block, with word numbers of the whole text."""
    fitting = F.filter(rules, lambda r: F.exists(r["keywords"], lambda k: F.contains(block["text"], k)))
    return F.flatten(F.transform(fitting, lambda r: F.transform(_places(block["text"], r["pattern"]), lambda p: F.struct(
        r["id"].alias("id"), r["label"].alias("label"), r["priority"].alias("priority"),
        (p["start"] + block["first"]).alias("start"), (p["stop"] + block["first"]).alias("stop")))))


def _outranks(a: Column, b: Column) -> Column:
    """``a`` covers ``b`` and is no worse evidence; of equal spans and priorities, the earlier rule stands."""
    covers = (a["start"] <= b["start"]) & (a["stop"] >= b["stop"])
    longer = (a["stop"] - a["start"]) > (b["stop"] - b["start"])
    return covers & ((a["priority"] > b["priority"]) | ((a["priority"] == b["priority"]) & (longer | (a["id"] < b["id"]))))


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with the licence notices found.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    Returns ``doc_id, n_words``; ``n_base, first_word, last_word, base_labels``:
    the number of places where a phrase's words stand, the first word of the
    first and of the last place, and the phrases' labels; ``labels``, those of
    the rules included; ``score``, the best evidence from 0 to 1; and
    ``detections``, the rules' spans of words. Labels are sorted and joined by
    commas. NULL texts have no words; repeated rows are each scanned; other
    columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    table, keywords = _rule_table(rules), gate(rules, phrases)
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _GAP, " "))
    n_words = F.when(F.col("plain") == "", 0).otherwise(_blanks(F.col("plain")) + 1)
    # Lower-casing all letters is quicker than A-Z alone, and finds at least as many texts.
    hinted = reduce(or_, [F.contains("lower", F.lit(k)) for k in keywords])
    words = F.when(hinted, F.split(ascii_lower(F.col("plain")), " "))
    first = lambda b: F.greatest(b * BLOCK - MARGIN, F.lit(0))
    blocks = F.transform(F.sequence(F.lit(0), F.ceil(F.size("words") / BLOCK).cast("int") - 1), lambda b: F.struct(
        b.alias("block"), first(b).alias("first"),
        F.array_join(F.slice("words", first(b) + 1, (b + 1) * BLOCK + MARGIN - first(b)), " ").alias("text")))
    base = _rule_table([Rule(label, 0, phrase, phrase) for phrase, label in phrases.items()])
    own = lambda found, b: F.filter(found, lambda d: (F.floor(d["start"] / BLOCK) == b["block"]))

    def kept(b: Column) -> Column:
        found = F.transform(F.array(_detections(b, table)), lambda ds: F.filter(
            ds, lambda d: ~F.exists(ds, lambda e: _outranks(e, d))))
        return own(F.flatten(found), b)

    scanned = (
        docs.select("doc_id", plain.alias("plain")).withColumn("lower", F.lower("plain"))
        .select("doc_id", n_words.cast("long").alias("n_words"), words.alias("words"))
        .select("doc_id", "n_words", F.filter(blocks, lambda b: F.rlike(b["text"], F.lit("|".join(keywords)))).alias("blocks"))
        .select("doc_id", "n_words", F.flatten(F.transform("blocks", lambda b: own(_detections(b, base), b))).alias("base"),
                F.flatten(F.transform("blocks", kept)).alias("detections")))
    labels = lambda found: F.coalesce(F.transform(found, lambda d: d["label"]), F.array().cast("array<string>"))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    best = F.array_max(F.transform("detections", lambda d: F.element_at(F.array(*map(F.lit, SCORES)), d["priority"])))
    return scanned.select(
        "doc_id", "n_words", F.greatest(F.coalesce(F.size("base"), F.lit(0)), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda d: d["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform("base", lambda d: d["start"])).cast("long").alias("last_word"),
        joined(labels("base")).alias("base_labels"),
        joined(F.concat(labels("base"), labels("detections"))).alias("labels"),
        F.coalesce(best, F.when(F.size("base") > 0, SCORES[0]), F.lit(0.0)).alias("score"), "detections")
