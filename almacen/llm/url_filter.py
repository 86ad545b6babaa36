"""Filtering web addresses before their pages are fetched: by stated rules, then by learned ones.

Learned rules are sets of address parts that, in labelled addresses, mostly come with unwanted pages.
Spark's FP-growth finds them; those with little support or confidence are dropped. The rest stand in
an inverted index by their rarest part. The index is a constant in the plan, so judging an address
needs no join and no shuffle, however often an address or a part occurs.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from zlib import crc32

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almacen.llm.shared import saved

#: Stands in the mined transactions for "this address was unwanted". No address part looks like it.
UNWANTED = "!"

#: Parts of an address that may take part in rules: those most often unwanted. They bound the number
#: of part sets that an address supports, and so the number of rules: 2 ** WIDTH / support.
WIDTH = 8


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _piece(url: Column | str, group: int) -> Column:
    """Host (1), path (2) or what follows (3); empty without ``://``."""
    whole = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(whole, r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$", group), F.lit(""))


def host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    return _lower(_piece(url, 1))


def path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _piece(url, 2)


def stated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host, then path, as in ``example.org/en/``) that fits, or null. A rule
    fits its host and all hosts below it if the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def parts(url: Column | str) -> Column:
    """An address's different parts: labels of the host (``shop.``), words behind it (``/sale``)."""
    labels = F.transform(F.regexp_extract_all(host(url), F.lit(r"[^.\-]+"), F.lit(0)), lambda x: F.concat(x, F.lit(".")))
    behind = _lower(F.concat(path(url), _piece(url, 3)))
    words = F.transform(F.regexp_extract_all(behind, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)), lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, words))


def learned_rules(
    labelled: DataFrame, most: int = 200_000, support: float = 0.001, least: int = 20, confidence: float = 0.8, url: str = "url", unwanted: str = "unwanted"
) -> list[list[str]]:
    """Sets of address parts that tell unwanted pages, from the boolean column ``unwanted``.

    An address with several labels counts as unwanted if one of them says so. Rules rest on ``most``
    different addresses at most, the first by hash; each holds for a share ``support`` of them, for
    ``least`` addresses and for a share ``confidence`` of the addresses with its parts. Rows without an
    address or a label are left out. No such sets, or no rows, give no rules.
    """
    known = labelled.where(F.col(url).isNotNull() & F.col(unwanted).isNotNull())
    known = known.groupBy(F.col(url).alias("url")).agg(F.max(unwanted).alias("unwanted"))
    sample = saved(known.orderBy(F.xxhash64("url"), "url").limit(most).select(F.xxhash64("url").alias("id"), "unwanted", parts("url").alias("parts")))
    n = sample.count()
    if not n:
        return []
    share = max(support, least / n)
    each = sample.select("id", "unwanted", F.explode_outer("parts").alias("part"))
    often = each.groupBy("part").agg(F.avg(F.col("unwanted").cast("int")).alias("rate"), F.count("*").alias("n")).where(F.col("n") >= share * n)
    frequent = F.when(F.col("rate").isNotNull(), F.struct("rate", "part"))
    telling = F.slice(F.sort_array(F.collect_list(frequent), asc=False), 1, WIDTH)
    items = F.transform(telling, lambda x: x["part"])
    baskets = (
        each.join(F.broadcast(often), "part", "left")
        .groupBy("id", "unwanted")
        .agg(items.alias("items"))
        .select(F.when(F.col("unwanted"), F.array_append("items", F.lit(UNWANTED))).otherwise(F.col("items")).alias("items"))
    )
    mined = FPGrowth(minSupport=min(share, 1.0), minConfidence=confidence).fit(baskets).associationRules
    rules = mined.where(F.col("consequent") == F.array(F.lit(UNWANTED))).select(F.array_sort("antecedent").alias("parts"))
    return sorted(r.parts for r in rules.collect())


def fits_any(parts: Column, rules: Sequence[Sequence[str]]) -> Column:
    """Whether ``parts`` hold all parts of one of ``rules``."""
    if not rules:
        return F.lit(False)
    uses = Counter(part for rule in rules for part in rule)
    slots: list[list[Sequence[str]]] = [[] for _ in range(2 * len(rules))]
    for rule in rules:
        rarest = min(rule, key=lambda part: (uses[part], part))
        slots[crc32(rarest.encode()) % len(slots)].append(rule)
    index = F.from_json(F.lit(json.dumps(slots)), "array<array<array<string>>>")

    def listed(part: Column) -> Column:
        return F.get(index, (F.crc32(part.cast("binary")) % len(slots)).cast("int"))

    return F.exists(parts, lambda part: F.exists(listed(part), lambda rule: F.size(F.array_except(rule, parts)) == 0))


def judged(urls: DataFrame, stated: dict[str, str], learned: Sequence[Sequence[str]], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the stated ``rule`` that fits (or null) and the ``verdict``:
    that of ``stated`` for this rule, else ``block`` if a learned rule fits, else ``allow``.

    Columns of these names are replaced. A null address has an empty host and path and is allowed.
    """
    rule = stated_rule(host(url), path(url), stated)
    verdict = F.lit(None).cast("string")
    for name, says in stated.items():
        verdict = F.when(rule == name, F.lit(says)).otherwise(verdict)
    by_parts = F.when(fits_any(parts(url), learned), F.lit("block")).otherwise(F.lit("allow"))
    return urls.withColumns({"host": host(url), "path": path(url), "rule": rule, "verdict": F.coalesce(verdict, by_parts)})
