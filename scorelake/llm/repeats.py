"""Removing passages that an earlier document already has.

A window is a number of consecutive words. Its minimiser is the smallest hash of the short word
runs in it, so equal windows have equal minimisers, and neighbouring windows mostly share theirs.
Consecutive windows with one minimiser travel as a single packed string to that minimiser's
bucket, where the rows are sorted by document and each window is looked up exactly.

Three measures keep the travelling rows few and the buckets small, and none changes the result:

- Minimisers are counted first, without their words. Strings whose minimiser occurs in one document
  only stay at home.
- A task that has seen a string in an earlier document settles later copies itself.
- Where a minimiser is very common, each window travels alone as a 128-bit digest that is also its
  bucket, so that no bucket gathers all surroundings of a common passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.config import materialize

#: Words in the runs whose hashes give the minimiser.
RUN = 5
#: Windows in one string at most, as a text of one repeated word has the same minimiser throughout.
LONGEST = 1000
#: Strings of one minimiser beyond which their windows travel alone.
CROWDED = 2000
#: Strings that a task remembers to settle copies itself.
REMEMBERED = 300_000

STRINGS = "minimiser long, doc_id long, text_hash long, start int, stop int"
ROWS = "bucket long, packed binary, doc_id long, text_hash long, start int, windows int"
FOUND = "doc_id long, text_hash long, start int, windows int"


def minimisers(words: list[bytes], window: int) -> np.ndarray:
    """The minimiser of each window."""
    run = min(RUN, window)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - run + 1, np.uint64)
    for i in range(run):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - run + 1 + i]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    least, width, wide = mixed, 1, window - run + 1
    while 2 * width <= wide:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[: len(least) - wide + width], least[wide - width :])


def strings(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each run of windows with one minimiser starts and stops, and the minimiser."""
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64)
    least = minimisers(words, window)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    inside = np.arange(len(least)) - np.repeat(starts, np.diff(np.append(starts, len(least))))
    starts = np.flatnonzero(inside % LONGEST == 0)
    return starts, np.append(starts[1:], len(least)), least[starts]


def spans(hit: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of consecutive numbers as (first, length)."""
    if hit:
        at = np.array(hit)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1))
        yield from zip(at[first].tolist(), np.diff(np.append(first, len(at))).tolist())


def shared_strings(docs: DataFrame, window: int) -> DataFrame:
    """Per document, its strings whose minimiser other documents have too, as arrays of equal length:
    ``starts``, ``stops``, ``minimisers`` and whether each is very common (``crowded``).

    The counts are written before they are joined, so that the join can split a common minimiser.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [strings(t.encode().split(), window) for t in batch["text"]]
            sizes = [len(starts) for starts, _, _ in found]
            starts, stops, least = (np.concatenate(part) for part in zip(*found)) if found else strings([], window)
            yield pd.DataFrame({
                "minimiser": least.view(np.int64),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), sizes),
                "text_hash": np.repeat(batch["text_hash"].to_numpy(np.int64), sizes),
                "start": starts.astype(np.int32),
                "stop": stops.astype(np.int32),
            })

    found = docs.mapInPandas(cut, STRINGS)
    counts = found.groupBy("minimiser").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.count("*") > CROWDED).alias("crowded")
    )
    shared = materialize(counts.where("first < last").select("minimiser", "crowded"))
    each = F.struct("start", "stop", "minimiser", "crowded")
    grouped = found.join(shared, "minimiser").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(each)).alias("s"))
    return grouped.select(
        "doc_id", "text_hash", F.col("s.start").alias("starts"), F.col("s.stop").alias("stops"),
        F.col("s.minimiser").alias("minimisers"), F.col("s.crowded").alias("crowded"),
    )


def pack(docs: DataFrame, window: int) -> DataFrame:
    """The strings that travel. Rows without a string are windows already known to be repeats."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            out = []
            for doc, text_hash, text, *found in zip(*(batch[c] for c in batch.columns)):
                words, known = text.encode().split(), []
                for start, stop, minimiser, single in zip(*(f.tolist() for f in found)):
                    step = 1 if single else stop - start
                    for at in range(start, stop, step):
                        packed = b" ".join(words[at : at + step + window - 1])
                        digest = xxhash.xxh3_128_digest(packed)
                        if seen.get(digest, doc) < doc:
                            known += range(at, at + step)
                            continue
                        if len(seen) >= REMEMBERED:
                            seen.clear()
                        seen[digest] = doc
                        bucket = int.from_bytes(digest[:8], "little", signed=True) if single else minimiser
                        out.append((bucket, digest if single else packed, doc, text_hash, at, step))
                out += [(text_hash, None, doc, text_hash, *span) for span in spans(known)]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in ROWS.split(", ")])

    marked = docs.join(shared_strings(docs, window), ["doc_id", "text_hash"])
    return marked.select("doc_id", "text_hash", "text", "starts", "stops", "minimisers", "crowded").mapInPandas(rows, ROWS)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bucket, seen = None, {}
        for batch in batches:
            out = []
            buckets = batch["bucket"].to_numpy()
            # A string alone in its bucket has no repeats; the edges of a batch cannot tell.
            differs = buckets[1:] != buckets[:-1]
            lonely = np.append(False, differs) & np.append(differs, False)
            columns = (batch[c] for c in batch.columns)
            for alone, (b, packed, doc, text_hash, start, n) in zip(lonely, zip(*columns)):
                if packed is None:
                    out.append((doc, text_hash, start, n))
                    continue
                if alone:
                    continue
                if b != bucket:
                    bucket, seen = b, {}
                if n == 1:
                    parts = [packed]
                else:
                    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
                    begins = [0, *(gaps[: n - 1] + 1).tolist()]
                    ends = [*gaps[window - 1 :].tolist(), len(packed)]
                    parts = [packed[i:j] for i, j in zip(begins, ends)]
                # One window may come in a longer string and, as a string of one, by itself.
                hit = [i for i, part in enumerate(parts) if seen.setdefault(part, doc) < doc]
                out += [(doc, text_hash, start + at, length) for at, length in spans(hit)]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in FOUND.split(", ")])

    sent = pack(docs, window).repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    return sent.mapInPandas(look_up, FOUND)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Removes the words of every window that also starts in a document with a smaller id.

    Words are separated by ASCII white space. Windows are judged on the texts as they came, not on
    what is left. Returns a row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_sha256``, the digest of the kept words joined by one space. A null text has no
    words. Rows that share an id repeat nothing from one another, and a row without an id neither
    loses words nor takes them from others.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # Both joins below shuffle the same rows by the same columns, which Spark does once.
    usable = texts.where("doc_id is not null and text is not null")
    runs = repeated_windows(usable, window).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "windows")).alias("runs")
    )

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, found):
            words = (text or "").encode().split()
            kept = words
            if runs is not None:
                gone = np.zeros(len(words), bool)
                for run in runs:
                    gone[run["start"] : run["start"] + run["windows"] + window - 1] = True
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
            digest = hashlib.sha256(b" ".join(kept)).hexdigest()
            rows.append((len(words), len(words) - len(kept), digest))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    joined = usable.join(runs, ["doc_id", "text_hash"], "left").unionByName(
        texts.where("doc_id is null or text is null"), allowMissingColumns=True
    )
    return joined.select("doc_id", keep("text", "runs").alias("r")).select("doc_id", "r.*")
