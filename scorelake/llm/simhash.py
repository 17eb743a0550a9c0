"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are 64 bits. By the generalised pigeonhole principle, cut the bits into parts and
give each part a threshold so that the thresholds plus one add up to the maximum distance plus
one: two fingerprints within that distance then lie within the threshold in at least one part.
Bits that tend to agree share a part, and dynamic programming gives the thresholds that promise
the least work. Each fingerprint looks up, part by part, all values within the threshold, and the
pairs found are verified.

Where very many fingerprints share one value of a part, pairs are not formed. Two fingerprints
lie within distance d just if some value lies within d // 2 bits of one and d - d // 2 of the
other, so such fingerprints are linked through the values around them instead, whose number does
not depend on the size of the group.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.config import materialize
from scorelake.llm.components import components

BITS = 64
#: Fingerprints read to see which bits agree; the plan changes the work, never the result.
SAMPLE = 2000
#: More fingerprints than this with one value of a part are linked through the values around them.
CROWDED = 200


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    ends = range(max(1, len(words) - shingle + 1))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), 65536):
        part = words[at : at + 65536 + shingle - 1]
        rows = zip(*(part[i:] for i in range(shingle))) if len(words) > shingle else [part]
        hashes = [xxhash.xxh64_intdigest(row, seed) for row in map(b" ".join, rows)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, 0, np.uint32)
    return int(np.packbits(ones * 2 > len(ends)).view(">i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the bit positions into equal parts; each gathers the bits most correlated with it."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(0) if len(bits) else 0
    norm = np.sqrt((bits**2).sum(0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(norm, norm)
    left, out = set(range(BITS)), []
    for i in range(parts):
        part = [min(left)]
        left.remove(part[0])
        while len(part) < (BITS - sum(map(len, out))) // (parts - i):
            best = max(left, key=lambda b: (alike[b, part].sum(), -b))
            part.append(best)
            left.remove(best)
        out.append(sorted(part))
    return out


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[tuple[int, int]]:
    """Parts as bit masks with their thresholds, for the least estimated lookups and candidates."""
    best, chosen = inf, []
    pairs = np.triu_indices(len(sample), 1)
    for parts in range(1, distance + 2):
        masks = [sum(1 << b for b in part) for part in group_bits(sample, parts)]
        costs = []
        for mask in masks:
            width = mask.bit_count()
            apart = np.bitwise_count((sample[pairs[0]] ^ sample[pairs[1]]) & np.uint64(mask))
            cost = [0.0]  # a threshold of -1 leaves the part out
            for t in range(distance + 1):
                lookups = sum(comb(width, i) for i in range(t + 1))
                near = (apart <= t).mean() if len(apart) else 0
                cost.append(rows * lookups + rows * rows / 2 * max(near, lookups / 2**width))
            costs.append(cost)
        # least[s]: the cheapest way for the parts so far to have thresholds + 1 that add up to s.
        least = {0: (0.0, ())}
        for cost in costs:
            step: dict[int, tuple[float, tuple[int, ...]]] = {}
            for s, (c, ts) in least.items():
                for t in range(distance + 2 - s):
                    step[s + t] = min(step.get(s + t, (inf, ())), (c + cost[t], (*ts, t - 1)))
            least = step
        total, thresholds = least[distance + 1]
        if total < best:
            best, chosen = total, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]
    return chosen


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def flips(mask: int, most: int) -> Column:
    """All ways to change up to ``most`` of the bits in ``mask``, as an array of values to XOR."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    sums = [sum(c) for n in range(most + 1) for c in combinations(bits, n)]
    return F.lit(np.array([signed(s) for s in sums], np.int64))


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all values of column ``fp`` within ``distance`` bits.

    ``prints`` has distinct values and is read several times.
    """
    rows = prints.count()
    share = min(1.0, SAMPLE / max(rows, 1))
    some = prints.where(F.pmod(F.xxhash64("fp"), F.lit(1_000_000)) < share * 1_000_000)
    sample = np.array([r.fp for r in some.limit(2 * SAMPLE).collect()], np.int64).view(np.uint64)
    found = []
    values, lookups = [], []
    for i, (mask, threshold) in enumerate(plan_parts(sample, rows, distance)):
        value = F.col("fp").bitwiseAND(F.lit(signed(mask)))
        values.append(prints.select(F.lit(i).alias("part"), value.alias("value"), "fp"))
        around = values[-1] if not threshold else prints.select(
            F.lit(i).alias("part"), F.explode(flips(mask, threshold)).alias("flip"), "fp"
        ).select("part", value.bitwiseXOR(F.col("flip")).alias("value"), "fp")
        lookups.append(around)
    stored, asked = values[0], lookups[0]
    for more, other in zip(values[1:], lookups[1:]):
        stored, asked = stored.union(more), asked.union(other)
    crowded = materialize(stored.groupBy("part", "value").count().where(F.col("count") > CROWDED))
    key = ["part", "value"]
    pairs = asked.withColumnRenamed("fp", "a").join(
        stored.join(crowded, key, "left_anti").withColumnRenamed("fp", "b"), key
    )
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = pairs.where((F.col("a") != F.col("b")) & (apart <= distance)).select("a", "b")
    if crowded.isEmpty():
        return found
    # The group of a value around them holds few fingerprints: only so many lie that near to it.
    inner = distance // 2
    close = asked.join(crowded, key, "left_semi").select("fp").distinct()
    every = (1 << BITS) - 1
    spread = close.select("fp", F.explode(flips(every, distance - inner)).alias("flip"))
    spread = spread.select(
        "fp",
        F.col("fp").bitwiseXOR(F.col("flip")).alias("value"),
        (F.bit_count("flip") <= inner).alias("inner"),
    )
    hubs = spread.groupBy("value").agg(
        F.min(F.when(F.col("inner"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("all")
    )
    hubs = hubs.where(F.col("a").isNotNull() & (F.size("all") > 1))
    around = hubs.select("a", F.explode("all").alias("b")).where("a != b")
    return found.union(around)


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through others.

    Returns a row for each row of ``docs``: the id, ``text_hash`` (which tells rows apart that
    share an id), ``fp``, ``group`` (the smallest fingerprint of the group) and ``component_id``
    (its smallest id). Texts that are null or have no words have fingerprint 0, linked like any
    other. Repeated rows stay; a group whose ids are all null has a null ``component_id``.
    """
    prints = materialize(
        docs.select(id_col, F.xxhash64("text").alias("text_hash"), simhash("text", shingle).alias("fp"))
    )
    firsts = materialize(prints.groupBy("fp").agg(F.min(id_col).alias("first")))
    roots = components(near_fingerprints(firsts.select("fp"), distance))
    groups = firsts.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("group")
    )
    least = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(groups.drop("first").join(least, "group"), "fp").select(
        id_col, "text_hash", "fp", "group", "component_id"
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id`` of each row of ``docs``."""
    groups = fingerprint_groups(docs, "doc_id", shingle, distance)
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest id."""
    groups = fingerprint_groups(docs, "doc_id", shingle, distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("group").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")
    )
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs["text"]) == kept["kept_hash"])
    rest = docs.join(kept, same, "left_semi")
    return rest.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).drop("_hash")
