"""Judge urls by host and path rules and by a list of blocked urls.

Rules allow or block a host with all its subdomains from a path on; of the rules
that fit, the longest decides. Other urls are blocked when their canonical form,
host and path without a trailing slash, is on the list.

A blocked Bloom filter keeps most urls away from the list: each listed url sets
eight bits of one 512-bit block, chosen by its hash. Urls whose bits are all set are
joined with the list itself, which removes the false positives, so the verdict
is exact at any fill of the filter. The filter has a fixed largest size and is broadcast;
the list is only ever joined by its urls.

A null url, or one without ``://``, has an empty host and path, fits no rule and is
allowed. Repeated rows are judged alike; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamward.llm.texts import fold_ascii

#: Eight longs a block: 65,536 blocks take 4 MB, enough for about three million urls at one per cent of false positives.
MAX_BLOCKS, WORDS = 65_536, 8
URLS_PER_BLOCK = 48


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    return (fold_ascii(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def canonical(host: Column, path: Column) -> Column:
    """What makes two urls the same entry of the list."""
    return F.concat(host, F.regexp_replace(path, "/+$", ""))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The (verdict, host, path) rule that decides, as struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith(f".{on}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """One bit in each long of a block, from six bits each of a second hash."""
    places = F.xxhash64(url, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(places, 6 * k)
                            .bitwiseAND(F.lit(63)).cast("int")) for k in range(WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, w0..w7) of a one-column table of canonical urls; at most ``blocks`` rows."""
    url = F.col(listed.columns[0])
    return (listed.select(_block(url, blocks).alias("block"), *(b.alias(f"w{k}") for k, b in enumerate(_bits(url))))
            .groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(WORDS))))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame,
               id_col: str = "page_id") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block).

    ``listed`` has a column ``url`` with the urls to block, in any form.
    """
    host, path = host_and_path(listed["url"])
    entries = listed.select(canonical(host, path).alias("entry")).where("entry != ''").distinct()
    blocks = min(MAX_BLOCKS, max(1, entries.count() // URLS_PER_BLOCK))
    host, path = host_and_path(pages["url"])
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    judged = split.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "entry", F.when(F.col("found").isNull(), canonical(F.col("host"), F.col("path"))))
    bits = _bits(F.col("entry"))
    hit = reduce(and_, (F.col(f"w{k}").bitwiseAND(b) != 0 for k, b in enumerate(bits)))
    possible = (judged.withColumn("block", _block(F.col("entry"), blocks))
                .join(F.broadcast(bloom_filter(entries, blocks)), "block", "left")
                # Urls that cannot be on the list get a key of their own, so that they stay spread out.
                .withColumn("maybe", F.when(hit, F.col("entry")).otherwise(
                    F.concat(F.lit("?"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))))))
    exact = possible.join(entries.select(F.col("entry").alias("maybe"), F.lit(True).alias("blocked")),
                          "maybe", "left")
    return exact.select("page_id", "host", "path", "found.rule", F.coalesce(
        "found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
