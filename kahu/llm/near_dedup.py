"""Near-duplicate documents by word shingles: fast similarity sketching, banding, exact verification.

Two documents are linked where their sets of distinct five-word shingles have a
Jaccard similarity of at least a limit. Documents that are linked, directly or through
others, form a group, named by its smallest id.

1. Each text is hashed to its shingle set and sketched. The sketch deals every
   shingle into one hashed bin per round, and earlier rounds win, until each bin is
   filled; after as many rounds as there are bins, round i fills bin i, so it always
   ends. A bin agrees between two documents with a probability equal to their
   similarity.
2. Documents with equal sets are one text from here on.
3. Texts that agree in a whole band of bins are candidates. There are as many bands
   of 8 bins as it takes to miss a pair at the limit with a chance of 3 in a million
   at most: 40 for a limit of 0.85, 70 for 0.8.
4. Each text is first compared with the text it shares most bands with, the
   smallest of a band standing for all. That joins most of a group with a number
   of comparisons that grows with its size, not its square.
5. Within a band, texts outside the largest group found so far are then compared
   with those of other groups. So no link between groups is lost, and pairs inside a
   group are never written out.

In steps 4 and 5, four bits per bin rule out most pairs. Only for the others are texts read
again and their full sets compared. A large group of texts that resemble each other a little
less than the limit would leave too many such pairs. So in a crowded band, the full sets
themselves are dealt into blocks, compared there, and only links that join groups come out.

Edge cases: texts of fewer than five words are one shingle; null texts and texts
without words have no shingles and are linked with nothing. Ids name documents: rows that
repeat an id count as one document, in which one text stands for any others, and get
the same result. A row without id has no group and is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import one_by_one, pick, scan_texts, staged
from kahu.operators.components import connected_components
from kahu.sources.tables import broadcast_if_small

SHINGLE_WORDS = 5
#: The limit for groups that are only reported, and the one for removing documents.
GROUPED_PERCENT = 85
REMOVED_PERCENT = 80
BAND_BINS = 8
PLANES = 4
#: How likely a pair at the limit may be missed by the bands, and by the bits.
MISSED = 3e-6
#: Pairs are written out in bands of so many texts at most, so their number grows with that of the texts.
CROWDED = 32
#: About how much of a crowded band's sets one side of a block holds.
BLOCK_BYTES = 32 << 20

# Odd multipliers of 64-bit mixing and of the polynomial that hashes shingles.
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
# Words hashed at a time, so a very long text needs little more memory than its words.
PART = 100_000


def bands_for(percent: int) -> int:
    """The fewest bands that miss a pair of this similarity rarely enough."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_BINS)))


def most_different(percent: int) -> int:
    """In how many bins the bits of a pair of this similarity differ at most, but for rare cases."""
    bins, differs = bands_for(percent) * BAND_BINS, (1 - percent / 100) * (1 - 0.5**PLANES)
    return int(NormalDist(bins * differs, math.sqrt(bins * differs * (1 - differs))).inv_cdf(1 - MISSED))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the hash base and of its inverse, as far as needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up = np.cumprod(np.append(np.uint64(1), np.full(2 * size, BASE, np.uint64)), dtype=np.uint64)
            inverse = pow(BASE, -1, 1 << 64)
            self.down = np.cumprod(np.append(np.uint64(1), np.full(2 * size, inverse, np.uint64)), dtype=np.uint64)


POWERS = Powers()


def hashed_runs(words: list[bytes]) -> np.ndarray:
    """A hash of each run of five words; of all words where there are fewer."""
    joined = np.frombuffer(b" ".join(words), np.uint8)
    POWERS.reach(len(joined) + 1)
    sums = np.cumsum(np.append(np.uint64(0), BYTE_VALUES[joined] * POWERS.up[: len(joined)]), dtype=np.uint64)
    blanks = np.flatnonzero(joined == 32)
    size = min(SHINGLE_WORDS, len(words))
    starts = np.append(0, blanks + 1)[: len(words) - size + 1]
    ends = np.append(blanks, len(joined))[size - 1 :]
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts])


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    last = max(1, len(words) - SHINGLE_WORDS + 1)
    parts = [hashed_runs(words[i : min(i + PART, last) + SHINGLE_WORDS - 1]) for i in range(0, last, PART)]
    return np.unique(np.concatenate(parts))


def sketch(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The fast similarity sketch of a non-empty set: one value per bin."""
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    values = np.full(bins, full)
    done = 0
    while done < 2 * bins and (values == full).any():
        # As many rounds at once as should fill the bins; earlier rounds have smaller values.
        step = min(2 * bins - done, max(1, 6 * bins // len(hashes)))
        rounds = np.arange(done, done + step, dtype=np.uint64)[:, None]
        drawn = mixed(hashes[None, :] + (rounds + np.uint64(1)) * np.uint64(BASE))
        into = np.where(rounds < bins, drawn % np.uint64(bins), rounds - np.minimum(rounds, np.uint64(bins)))
        np.minimum.at(values, into.ravel().astype(np.int64), ((rounds << np.uint64(48)) | (drawn >> np.uint64(16))).ravel())
        done += step
    return values


def set_name(own: np.ndarray) -> bytes:
    """Equal for equal sets only, but for one chance in 2^128."""
    order = mixed(own + np.uint64(1))
    return b"".join(x.to_bytes(8, "little") for x in (int(np.bitwise_xor.reduce(own)), int(order.sum(dtype=np.uint64)), len(own)))


def make_sketch(n_bands: int):
    places = np.arange(n_bands, dtype=np.uint64) + np.uint64(1)

    def scan(text: str | None) -> dict:
        own = shingles(text)
        if not len(own):
            return {"n": 0, "same": None, "bands": None, "bits": None}
        values = mixed(sketch(own, n_bands * BAND_BINS))
        bands = places * np.uint64(BASE)
        for column in values.reshape(n_bands, BAND_BINS).T:
            bands = mixed(bands ^ column)
        values = np.pad(values, (0, -len(values) % 64))
        bits = np.packbits((values >> np.arange(PLANES, dtype=np.uint64)[:, None]).astype(np.uint8) & 1).view(np.int64)
        return {
            "n": len(own),
            "same": set_name(own),
            "bands": bands.view(np.int64).tolist(),
            "bits": bits.tolist(),
        }

    return one_by_one(scan)


def make_sets():
    def scan(text: str | None) -> dict:
        own = shingles(text)
        return {"same": set_name(own) if len(own) else None, "set": own.tobytes()}

    return one_by_one(scan)


def members_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def shingle_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, set) of the documents with these ids; their texts are hashed again."""
    wanted = staged(ids.distinct(), "wanted-sets")
    found = scan_texts(texts.join(broadcast_if_small(wanted), "doc_id", "left_semi"), "text", make_sets, "same binary, set binary", "found")
    # Of rows that repeat an id, the text that was sketched counts.
    return staged(found.groupBy("doc_id").agg(F.min_by("found.set", "found.same").alias("set")), "shingle-sets")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    left = pairs.join(sets.toDF("a", "set_a"), "a")
    both = left.join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * common >= percent * (len(p) + len(q) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return staged(both.mapInArrow(run, "a bigint, b bigint"), "near-links")


def joining_links(block: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) of the askers in a block with its other texts, as many as hold the linked groups together."""
    asks = block["asks"]
    held, askers = block.filter(pc.invert(asks)), block.filter(asks)
    found: list[tuple[int, int]] = []
    if len(held) and len(askers):
        sets = held["set"].to_pylist()
        sizes = np.array([len(x) // 8 for x in sets])
        starts = np.append(0, np.cumsum(sizes)[:-1])
        known, places = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        ids, groups = held["doc_id"].to_numpy(), held["group"].to_numpy()
        joined, asked = groups.copy(), np.zeros(len(known), np.int32)
        for doc_id, group, own in zip(askers["doc_id"].to_pylist(), askers["group"].to_pylist(), askers["set"], strict=True):
            own = np.frombuffer(own.as_buffer(), np.uint64)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at = at[known[at] == own]
            asked[at] = 1
            common = np.add.reduceat(asked[places], starts)
            asked[at] = 0
            linked = np.flatnonzero((100 * common >= percent * (sizes + len(own) - common)) & (groups != group))
            if len(linked):
                # One link for each group, and those are one group from here on.
                reached, first = np.unique(joined[linked], return_index=True)
                found += [(doc_id, int(other)) for other in ids[linked[first]]]
                if len(reached) > 1:
                    joined[np.isin(joined, reached)] = reached[0]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def crowd_links(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups in crowded bands; ``crowd`` has (band, doc_id, group, asks)."""
    rows = staged(crowd.join(sets, "doc_id"), "crowded-sets")
    parts = rows.groupBy("band").agg(F.ceil(F.sum(F.octet_length("set")) / BLOCK_BYTES).cast("int").alias("parts"))
    dealt = rows.join(parts, "band").withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    # Each part of the texts meets each part of the askers in a block.
    every, columns = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), ["band", "doc_id", "group", "set"]
    held = dealt.select(*columns, F.lit(False).alias("asks"), F.col("own").alias("part"), every.alias("other"))
    askers = dealt.filter("asks").select(*columns, F.lit(True).alias("asks"), every.alias("part"), F.col("own").alias("other"))
    blocks = held.unionByName(askers).groupBy("band", "part", "other")
    return staged(blocks.applyInArrow(lambda block: joining_links(block, percent), "a bigint, b bigint"), "crowd-links")


def bits_agree(percent: int) -> F.Column:
    """Whether the columns ``bits`` and ``bits_a`` leave room for this similarity."""
    words = math.ceil(bands_for(percent) * BAND_BINS / 64)
    differing = F.lit(0)
    for i in range(words):
        planes = [F.col("bits")[i + k * words].bitwiseXOR(F.col("bits_a")[i + k * words]) for k in range(PLANES)]
        differing = differing + F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), planes))
    return differing <= most_different(percent)


def mark(band: F.Column) -> F.Column:
    """A band in 31 bits: enough to tell those of two texts apart."""
    return band.bitwiseAND(0x7FFFFFFF).cast("int")


def text_groups(texts: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the texts linked with others; ``sketches`` has one row per distinct set."""
    # Dealt out once, for the counts as well as for their members.
    bands = sketches.select("doc_id", F.explode("bands").alias("band")).repartition("band")
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = staged(bands.join(shared.drop("n"), "band"), "band-members")
    marks = F.transform("bands", mark).alias("marks")
    bits = staged(sketches.select("doc_id", "bits", marks).join(broadcast_if_small(members.select("doc_id").distinct()), "doc_id", "left_semi"), "member-bits")
    often = members.filter("doc_id != first").groupBy("doc_id", "first").count()
    nearest = often.groupBy("doc_id").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("first"))
    compared = nearest.join(bits.drop("marks"), "doc_id").join(bits.drop("marks").toDF("first", "bits_a"), "first").filter(bits_agree(percent))
    nearest = staged(compared.select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "nearest-pairs")
    links = verified(nearest, shingle_sets(texts, members_of(nearest)), percent)
    groups = connected_components(links).toDF("doc_id", "group")

    # Per band, the largest group so far stands aside; the rest meets everyone of another group.
    grouped = members.join(groups, "doc_id", "left").select("band", "doc_id", F.coalesce("group", "doc_id").alias("group"))
    sizes = grouped.groupBy("band", "group").count()
    main = sizes.groupBy("band").agg(
        F.max_by("group", F.struct("count", "group")).alias("main"), F.count(F.lit(1)).alias("groups"), (F.sum("count") > CROWDED).alias("crowded")
    )
    open_bands = staged(grouped.join(main.filter("groups > 1").drop("groups"), "band").join(bits, "doc_id"), "open-bands")
    crowd = open_bands.filter("crowded").select("band", "doc_id", "group", (F.col("group") != F.col("main")).alias("asks"))
    open_bands = open_bands.filter("NOT crowded").drop("crowded")
    rest = open_bands.filter("group != main").select("band", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "group", "bits", "marks", "main")])
    # Where both stand outside the main group, the smaller id asks.
    asked = (F.col("group") != F.col("group_a")) & ((F.col("group") == F.col("main_a")) | (F.col("doc_id_a") < F.col("doc_id")))
    # A pair that shares several bands is taken from the one with the smallest mark.
    once = F.array_min(F.array_intersect("marks", "marks_a")) == mark(F.col("band"))
    met = rest.join(open_bands.drop("main"), "band").filter(asked & bits_agree(percent) & once)
    pairs = staged(met.select(F.col("doc_id_a").alias("a"), F.col("doc_id").alias("b")), "near-pairs")
    sets = shingle_sets(texts, members_of(pairs).unionByName(crowd.select("doc_id")))
    return connected_components(links.unionByName(verified(pairs, sets, percent)).unionByName(crowd_links(crowd, sets, percent)))


def near_duplicate_groups(docs: DataFrame, percent: int = GROUPED_PERCENT) -> DataFrame:
    """Per document: the size of its shingle set, its group, and whether it is the one to keep.

    Documents are linked from a similarity of so many percent on.
    """
    texts = pick(docs, "doc_id", "text")
    found = scan_texts(texts, "text", partial(make_sketch, bands_for(percent)), "n bigint, same binary, bands array<bigint>, bits array<bigint>", "found")
    sketched = staged(found.select("doc_id", "found.*"), "sketches")
    usable = sketched.filter(F.col("doc_id").isNotNull() & F.col("same").isNotNull())
    # One text per id, and one id per set: both are chosen without moving the sketches.
    own = usable.groupBy("doc_id").agg(F.min("same").alias("same"))
    one_each = own.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    copies = own.join(one_each.filter("copies > 1").select("same", F.col("doc_id").alias("first")), "same")
    sets = usable.groupBy("same").agg(F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    groups = text_groups(texts, sets.join(one_each.select("same", "doc_id"), "same"), percent)
    # Copies follow the text that stands for them.
    followed = copies.join(groups, copies["first"] == groups["node"], "left").select("doc_id", F.coalesce("component", "first").alias("component"))
    named = groups.select(F.col("node").alias("doc_id"), "component").unionByName(followed).groupBy("doc_id").agg(F.min("component").alias("component"))
    result = sketched.select("doc_id", F.col("n").alias("n_shingles")).join(named, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, percent: int = REMOVED_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Of rows that repeat an id, one stays.
    """
    groups = staged(near_duplicate_groups(docs, percent), "near-groups")
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    own = f"c{docs.columns.index('doc_id')}"
    dropped = groups.filter(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct()
    kept = plain.join(dropped, F.col(own) == F.col("dropped"), "left_anti")
    if not groups.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty():
        kept = kept.filter(F.col(own).isNotNull()).dropDuplicates([own]).unionByName(kept.filter(F.col(own).isNull()))
    return kept.toDF(*docs.columns)
