"""Document fingerprints from the content words that follow common words.

Text that carries a page's message is rich in common words such as "the" or "und"; menus and lists
are not. Each common word is an anchor, and with the chain of content words after it it forms one
signature. The set of a document's signatures is its fingerprint. Two fingerprints are compared by
the Jaccard likeness of their sets, and sets of too different length are never compared."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrato.llm.words import hash_words, mix

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from have in is it of on or that the this to was with
am auf das dem den der des die ein eine für ist mit nicht sich und von zu
au dans de des du elle est et il la le les par pas pour que qui sur un une
con del el en los las no para por se su una y
""".split()
#: Content words in the chain after an anchor.
CHAIN = 3


def signature_sets(texts: Sequence[str | None], chain: int = CHAIN) -> list[np.ndarray]:
    """Per text, its sorted distinct signatures as 32-bit numbers.

    A text in which no anchor has a whole chain after it uses every word as an anchor, and one too
    short even for that is one signature as a whole. Only texts without words have none."""
    anchors = np.sort(hash_words([" ".join(ANCHORS)])[0])
    hashes, bounds = hash_words(texts)
    if not len(hashes):
        return [np.zeros(0, np.uint32) for _ in texts]
    common = anchors[np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)] == hashes
    content = np.flatnonzero(~common)
    out = []
    spots = _chains(hashes, np.flatnonzero(common), content, chain)
    starts = np.searchsorted(spots[0], bounds)
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        lo, hi = starts[k], starts[k + 1]
        signatures = spots[1][lo:hi][spots[2][lo:hi] < b]
        if not len(signatures) and b > a:
            own = hashes[a:b]
            _, signatures, _ = _chains(own, np.arange(len(own)), np.arange(len(own)), chain)
            if not len(signatures):
                signatures = mix(np.array([(own * np.arange(1, 2 * len(own), 2, dtype=np.uint64)).sum()], np.uint64))
        short = np.sort(signatures.astype(np.uint32))
        out.append(short[np.concatenate(([True], short[1:] != short[:-1]))] if len(short) else short)
    return out


def _chains(hashes: np.ndarray, anchors: np.ndarray, content: np.ndarray, chain: int):
    """Position, signature and last position of each anchor that has ``chain`` content words after it."""
    after = np.searchsorted(content, anchors, side="right")
    whole = after + chain <= len(content)
    anchors, after = anchors[whole], after[whole]
    signature = hashes[anchors]
    for k in range(chain):
        signature = mix(signature + hashes[content[after + k]])
    return anchors, signature, content[after + chain - 1] if len(after) else after


def to_text(signatures: np.ndarray) -> str:
    """A fingerprint as text: eight hex digits per signature, in order."""
    return signatures.astype(">u4").tobytes().hex()


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two signature sets, 0 to 1; two empty sets are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate((a, b)))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def fingerprint_texts(
    df: DataFrame, fingerprints: Mapping[str, str], likeness: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Add a fingerprint column for each text column: ``fingerprints`` maps new name to text column.

    ``likeness`` maps further new names to two text columns whose fingerprints are compared.
    Equal texts have equal fingerprints; null counts as empty, and an empty text has the empty
    fingerprint. All other columns stay as they are."""
    likeness = dict(likeness or {})
    texts = list(dict.fromkeys([*fingerprints.values(), *(c for pair in likeness.values() for c in pair)]))
    kept = [c for c in df.columns if c not in {*fingerprints, *likeness}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                read = {c: part.column(f"text {k}").to_pylist() for k, c in enumerate(texts)}
                distinct = list({t for column in read.values() for t in column})
                known = dict(zip(distinct, signature_sets(distinct)))
                columns = [part.column(k) for k in range(len(kept))]
                columns += [pa.array([to_text(known[t]) for t in read[c]], pa.string()) for c in fingerprints.values()]
                columns += [
                    pa.array([jaccard(known[x], known[y]) for x, y in zip(read[a], read[b])], pa.float64())
                    for a, b in likeness.values()
                ]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *fingerprints, *likeness])

    given = df.select(*kept, *(F.col(c).cast("string").alias(f"text {k}") for k, c in enumerate(texts)))
    schema = df.select(*kept).schema
    for name in fingerprints:
        schema = schema.add(name, "string")
    for name in likeness:
        schema = schema.add(name, "double")
    return given.mapInArrow(run, schema)


def similar_fingerprints(df: DataFrame, fingerprint: str = "fingerprint", percent: int = 75) -> DataFrame:
    """Pairs ``a, b`` (a < b) of distinct fingerprints at least ``percent`` percent alike, with their
    ``likeness``. Join back on the fingerprint to reach the documents; empty fingerprints and nulls
    form no pairs.

    Sets are partitioned by length so that alike sets lie in the same or the next partition. There
    they meet on one of the signatures that no alike partner can miss, and only pairs whose lengths
    allow the likeness are compared."""
    share = percent / 100
    sets = (
        df.select(F.col(fingerprint).alias("id")).where("length(id) > 0").distinct()
        .withColumn("size", (F.length("id") / 8).cast("int"))
        .withColumn("signatures", F.regexp_extract_all("id", F.lit("(.{8})"), F.lit(1)))
        .withColumn("band", F.floor(F.log("size") / -np.log(share)).cast("int"))
    )
    prefix = F.slice("signatures", 1, F.col("size") - F.ceil(share * F.col("size")).cast("int") + 1)
    listed = sets.withColumn("signature", F.explode(prefix))
    probing = listed.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))
    x, y = listed.alias("x"), probing.alias("y")
    shared = F.size(F.array_intersect("x.signatures", "y.signatures"))
    return (
        x.join(y, ["band", "signature"])
        .where("x.size < y.size or x.size = y.size and x.id < y.id")
        .where(F.col("x.size") >= share * F.col("y.size"))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"),
                (shared / (F.col("x.size") + F.col("y.size") - shared)).alias("likeness"))
        .where(F.col("likeness") >= share)
        .distinct()
    )
