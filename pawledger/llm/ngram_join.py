"""Documents whose word n-gram sets are nearly equal, found by vertical partitioning.

The n-grams of the whole corpus have one global order, that of their
fingerprints. The order is cut into fragments, and every document's set falls
into one part per fragment:

1. *Candidates.* Two sets within the Jaccard bound differ in at most k n-grams,
   so with k + 2 fragments at least two parts are equal. Documents sharing an
   equal part are candidates; no frequency table is needed, and a passage that
   many documents share does not link them unless it fills a whole part.
2. *Sketches.* Passages that documents share can tie very many candidates into one
   class. The sets of a class too large for one block are first compared by
   sketches of a fixed size, which never lose a link, and so fall into finer classes.
3. *Overlaps.* The sets of candidates that hang together are brought together,
   in blocks of bounded size, and the overlap of each pair is counted fragment
   by fragment and summed. The sums decide the links exactly.
4. *Classes.* Only a spanning set of links leaves a block; connected components
   give the classes.

Where many documents hold the same passages, most of them would become candidates.
A first step then sifts them: every fragment of the order counts, for itself, how
many n-grams of each set other sets hold too, and the counts are summed per set. A
set with a partner within the bound shares at least that part of its n-grams.

Documents with equal sets are one node from the start, so copies are never
compared. The number of fragments depends on the set size; sizes are grouped
in bands, and a set takes part in each band in which a larger partner may lie.

A text with fewer than n words has its whole word sequence as its only n-gram.
NULL, empty and blank texts have no n-gram and are linked with nothing. A NULL
``doc_id`` is kept and never names a class that has another id. Repeated rows
count as equal documents. An empty table gives an empty result. Only doc_id and
text are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm.batches import small_parts, utf8_values, whole_groups
from pawledger.llm.components import connected_components
from pawledger.operators.joins import checked_broadcast
from pawledger.session import checkpointed

# Word hashes remembered per worker.
WORD_CACHE = 1_000_000

# Each size band reaches this far above its smallest set.
BAND_RATIO = 1.5

# Bits of a part's hash that name its band.
BAND_BITS = 6

# Parts gathered in a task before they are passed on.
CHUNK_PARTS = 2_000_000

# N-grams packed together before they are dealt to the fragments, and those of one fragment.
CHUNK_GRAMS = 4_000_000
FRAGMENT_GRAMS = 2_000_000

# Fragments are counted strand by strand, so a set has a bounded number of partial counts.
# Only where a strand would hold more n-grams than this, there are more strands.
STRANDS = 32
STRAND_GRAMS = 128_000_000

# Partial counts merged in a task before they are passed on.
CHUNK_COUNTS = 4_000_000

# Candidate sets compared in one block at most (two half blocks meet in each pair of blocks).
BLOCK_SETS = 1_024

# Bits of a set's sketch, and sketches compared in one block at most.
SKETCH_BITS = 1_024
SKETCH_SETS = 2_048

# Rows of a few numbers each that are broadcast to the documents; beyond it their texts are shuffled.
KEY_ROWS = 1_000_000

# Cells of one fragment's membership matrix.
MATRIX_CELLS = 4_000_000

ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


class WordHashes(dict):
    """64-bit word hashes, computed once per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        return value


def mix(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * ODD[3]
    values = (values ^ (values >> np.uint64(29))) * ODD[0]
    return values ^ (values >> np.uint64(32))


def ngram_set(text: bytes, n: int, hashes: WordHashes) -> np.ndarray:
    """The distinct word n-grams of a UTF-8 text as ascending 64-bit fingerprints."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.int64, len(found)).view(np.uint64)
    size = min(n, len(h))
    value = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        value = mix(value * ODD[1] + h[i:len(h) - size + 1 + i])
    value.sort()
    return value[np.concatenate([[True], value[1:] != value[:-1]])]


def bands(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """(band, largest difference of a linked pair) for every band in which a set of size ``n`` may meet a partner."""
    low, band = 1, 0
    while low <= n * 100 // percent:
        high = max(low, int(low * BAND_RATIO))
        if high >= n:
            yield band, 2 * high * (100 - percent) // (100 + percent)
        low, band = high + 1, band + 1


def signatures(grams: np.ndarray, percent: int) -> list[np.ndarray]:
    """Hashes of the parts of a set, one array per band."""
    found = []
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams + ODD[2]), dtype=np.uint64)])
    for band, difference in bands(len(grams), percent):
        if difference == 0:
            continue  # only equal sets are linked here, and those are one node
        fragments = difference + 2
        cuts = cut_points(grams, fragments)
        full = np.flatnonzero(cuts[1:] > cuts[:-1])
        label = np.uint64(band << 32) + full.astype(np.uint64)
        found.append(in_band(mix((sums[cuts[full + 1]] - sums[cuts[full]]) ^ mix(label)), band))
        if fragments - len(full) > 1:
            # The equal parts may all be empty. Then both sets have two empty
            # parts, and they meet on one of their smallest n-grams instead.
            prefix = len(grams) - -(-len(grams) * percent // 100) + 1
            found.append(in_band(mix(grams[:prefix] ^ mix(np.array([(band << 32) + (1 << 31)], np.uint64))), band))
    return found


def in_band(values: np.ndarray, band: int | np.ndarray) -> np.ndarray:
    """Put the size band into the first ``BAND_BITS`` bits of hashes."""
    return values >> np.uint64(BAND_BITS) | np.asarray(band).astype(np.uint64) << np.uint64(64 - BAND_BITS)


def cut_points(grams: np.ndarray, fragments: int) -> np.ndarray:
    """Where each of the equal ranges of the fingerprint order begins in an ascending set."""
    edges = (np.arange(1, fragments, dtype=np.float64) * (2.0 ** 64 / fragments)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])


def _read_sets(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")


def _fingerprint(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, text_key, n_shingles and node (the set's fingerprint, NULL for an empty set) of every document."""
    def describe(batches):
        hashes = WordHashes()
        for batch in small_parts(batches):
            sets = [ngram_set(t, n, hashes) for t in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "text_key", "n_shingles", "node"])

    return _read_sets(docs).mapInArrow(describe, "doc_id long, text_key long, n_shingles long, node long")


def _part_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(part, node) rows whose equal parts tell which sets are candidates.

    Sets that meet on a part within a task are tied together there, by a part of
    their own, so that every part leaves a chunk of rows once and a part common
    to very many sets never fills a task of the shuffle.
    """
    def parts(batches):
        hashes, seen, held = WordHashes(), set(), 0
        values, nodes, counts = [], [], []
        for batch in batches:
            for text in utf8_values(batch.column("text")):
                grams = ngram_set(text, n, hashes)
                node = _fingerprint(grams)
                if node in seen:
                    continue
                seen.add(node)
                found = signatures(grams, percent)
                values += found
                nodes += [node] * len(found)
                counts += map(len, found)
                held += sum(map(len, found))
                if held > CHUNK_PARTS:
                    yield tied(values, nodes, counts)
                    values, nodes, counts, held = [], [], [], 0
        if values:
            yield tied(values, nodes, counts)

    return docs.select("text").mapInArrow(parts, "part long, node long")


def tied(values: list[np.ndarray], nodes: list[int], counts: list[int]) -> pa.RecordBatch:
    """One row per part with its first node, and two rows for each further node that it ties to the first."""
    part, node = np.concatenate(values), np.repeat(np.array(nodes, np.int64), counts)
    order = np.lexsort((node, part))
    part, node = part[order], node[order]
    new = np.concatenate([[True], part[1:] != part[:-1]])
    first = node[np.flatnonzero(new)][np.cumsum(new) - 1]
    bands_of = (part[~new] >> np.uint64(64 - BAND_BITS)).astype(np.int64)
    band, *ties = np.unique(np.stack([bands_of, first[~new], node[~new]])[:, first[~new] != node[~new]], axis=1)
    own = in_band(mix(mix(ties[0].view(np.uint64)) + ties[1].view(np.uint64)), band)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([part[new], own, own]).view(np.int64)),
                                       pa.array(np.concatenate([node[new], ties[0], ties[1]]))], ["part", "node"])


def repeated(values: np.ndarray) -> np.ndarray:
    """Which of the sorted values occur more than once."""
    same = np.concatenate([[False], values[1:] == values[:-1], [False]])
    return same[1:] | same[:-1]


def packed(sets: list[np.ndarray], owners: list[int], fragments: int) -> pa.RecordBatch:
    """The n-grams of some sets, one row per fragment: 32 bits of each n-gram and its owner.

    An n-gram of several of these sets is credited to them at once (last row) and
    sent on without owner, so one that very many sets hold stays one entry here.
    """
    grams, owner = np.concatenate(sets), np.repeat(np.array(owners, np.uint32), [len(s) for s in sets])
    order = np.argsort(grams)
    grams, owner = grams[order], owner[order]
    shared = repeated(grams)
    credited, credits = np.unique(owner[shared], return_counts=True)
    first = np.concatenate([[True], grams[1:] != grams[:-1]])
    grams, owner = grams[first], np.where(shared, 0, owner).astype(np.uint32)[first]
    cuts = cut_points(grams, fragments)
    within = (grams * np.uint64(fragments) >> np.uint64(32)).astype(np.uint32)
    slices = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array([*range(fragments), owners[0] % fragments], pa.int64()),
         pa.array([*(within[x].tobytes() for x in slices), None], pa.binary()),
         pa.array([*(owner[x].tobytes() for x in slices), credited.tobytes()], pa.binary()),
         pa.array([*[None] * fragments, credits.astype(np.int64).tobytes()], pa.binary())],
        ["fragment", "grams", "owners", "credits"])


def shared_in_fragment(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Owners and how many of their n-grams in one fragment, or credited before, other sets hold too."""
    own = [r for r in rows if r["grams"] is not None]
    grams = np.frombuffer(b"".join(r["grams"] for r in own), np.uint32)
    owner = np.frombuffer(b"".join(r["owners"] for r in own), np.uint32)
    order = np.argsort(grams)
    found = owner[order][repeated(grams[order])] if len(grams) else owner
    credited = [r for r in rows if r["grams"] is None]
    return summed([(found, np.ones(len(found), np.int64)),
                   *((np.frombuffer(r["owners"], np.uint32), np.frombuffer(r["credits"], np.int64)) for r in credited)])


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Owners and the sums of their counts in all parts."""
    owners, at = np.unique(np.concatenate([owners for owners, _ in parts]), return_inverse=True)
    return owners, np.bincount(at, np.concatenate([counts for _, counts in parts]), len(owners)).astype(np.int64)


def owner_of(node: int) -> int:
    """32 bits of a set's fingerprint, never 0. Sets that agree in them share their counts, which sifts less."""
    return node & 0xFFFFFFFF or 1


def _sift(docs: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """The documents whose sets share enough n-grams with other sets, whichever these are, to have a partner."""
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    strands = max(STRANDS, total // STRAND_GRAMS)
    fragments = strands * (1 + total // (strands * FRAGMENT_GRAMS))

    def pack(batches):
        hashes, seen, held, sets, owners = WordHashes(), set(), 0, [], []
        for batch in batches:
            for text in utf8_values(batch.column("text")):
                grams = ngram_set(text, n, hashes)
                node = _fingerprint(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    sets.append(grams)
                    owners.append(owner_of(node))
                    held += len(grams)
                if held > CHUNK_GRAMS:
                    yield packed(sets, owners, fragments)
                    held, sets, owners = 0, [], []
        if sets:
            yield packed(sets, owners, fragments)

    def count(batches):
        strand, parts, held = None, [], 0
        for batch in whole_groups(batches, ["strand", "fragment"]):
            rows, start = batch.to_pylist(), 0
            for end in range(1, len(rows) + 1):
                if end < len(rows) and rows[end]["fragment"] == rows[start]["fragment"]:
                    continue
                if parts and (rows[start]["strand"] != strand or held > CHUNK_COUNTS):
                    parts = [summed(parts)]
                    held = len(parts[0][0])
                    if rows[start]["strand"] != strand or held > CHUNK_COUNTS // 2:
                        yield counted(*parts[0])
                        parts, held = [], 0
                strand = rows[start]["strand"]
                parts.append(shared_in_fragment(rows[start:end]))
                held += len(parts[-1][0])
                start = end
        if parts:
            yield counted(*summed(parts))

    def counted(owners, counts):
        return pa.RecordBatch.from_arrays([pa.array(owners.astype(np.int64)), pa.array(counts)], ["owner", "shared"])

    shared = (docs.select("text").mapInArrow(pack, "fragment long, grams binary, owners binary, credits binary")
              .withColumn("strand", F.col("fragment") % strands)
              .repartition("strand").sortWithinPartitions("strand", "fragment").mapInArrow(count, "owner long, shared long")
              .filter("owner > 0").groupBy("owner").agg(F.sum("shared").alias("shared")))
    low = F.col("node").bitwiseAND(0xFFFFFFFF)
    chosen = (described.filter("node IS NOT NULL")
              .join(shared, F.when(low == 0, 1).otherwise(low) == F.col("owner"))
              .filter(100 * F.col("shared") >= percent * F.col("n_shingles")).select("text_key").distinct())
    chosen = checked_broadcast(chosen, KEY_ROWS, materialize=True)
    return docs.join(chosen, F.xxhash64("text") == chosen.text_key, "left_semi")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The overlap of every pair of sets: counted per fragment of the common order, then summed."""
    grams, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.bincount(places, minlength=len(grams)) > 1
    keep = shared[places]
    places, owners = (np.cumsum(shared) - 1)[places[keep]], owners[keep]
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    width = max(1, MATRIX_CELLS // len(sets))
    total = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(shared.sum()), width):
        start, end = np.searchsorted(places, [low, low + width])
        member = np.zeros((len(sets), min(width, int(shared.sum()) - low)), np.float32)
        member[owners[start:end], places[start:end] - low] = 1
        total += (member @ member.T).astype(np.int64)
    return total


def spanning_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set of its class, by links within these sets."""
    sizes = np.array([len(s) for s in sets])
    return first_of_class((100 + percent) * overlaps(sets) >= percent * (sizes[:, None] + sizes[None, :]))


def first_of_class(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the number of the first row that links lead to."""
    label = np.arange(len(linked), dtype=np.int32)
    while True:
        least = np.where(linked, label[None, :], np.int32(len(linked))).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def sketch(grams: np.ndarray) -> bytes:
    """One bit per range of hashes: whether an odd number of the set's n-grams falls into it.

    An n-gram that only one of two sets holds turns one bit, so their sketches
    differ in no more bits than the sets differ in n-grams.
    """
    places = (mix(grams ^ ODD[1]) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=SKETCH_BITS).astype(np.uint8) & 1).tobytes()


def sketched_links(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first set of its class, by the links that the sketches leave possible."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1), axis=1)
    signs = 1 - 2 * bits.astype(np.float32)
    apart = (SKETCH_BITS - signs @ signs.T) / 2
    return first_of_class((100 + percent) * apart <= (100 - percent) * (sizes[:, None] + sizes[None, :]))


def _block_links(sets: DataFrame, blocks: Column, columns: list[str], span) -> DataFrame:
    """Links (u, v) between the nodes of each class, a spanning set per block.

    A class of more than half a block is dealt into that many parts, and every
    two parts meet. ``span`` gets a batch and the rows of a block's distinct
    nodes, and gives for each the number of the first one of its class.
    """
    def link(batches):
        for batch in whole_groups(batches, ["block"]):
            block, nodes = batch.column("block").to_numpy(), batch.column("node").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]]))
            u, v = [], []
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                own, first = np.unique(nodes[start:end], return_index=True)
                if len(own) < 2:
                    continue
                label = span(batch, start + first)
                moved = np.flatnonzero(label != np.arange(len(own)))
                u.append(own[moved])
                v.append(own[label[moved]])
            if u:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(u)), pa.array(np.concatenate(v))], ["u", "v"])

    part = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda j: j != part)))
    dealt = (sets.withColumn("blocks", blocks.cast("long"))
             .select("klass", "node", *columns, part.alias("part"), other.alias("other"))
             .select(F.xxhash64("klass", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                     "node", *columns))
    return dealt.repartition("block").sortWithinPartitions("block").mapInArrow(link, "u long, v long")


def blocks_of(sets: int) -> Column:
    """Into how many parts a class is dealt when ``sets`` sets fit into a block."""
    return F.when(F.col("nodes") <= sets, F.lit(1)).otherwise(F.ceil(F.col("nodes") * 2 / sets))


def _possible_links(candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (u, v) that hold together all nodes whose sets may be within the bound, judged by sketches."""
    def sketches(batches):
        hashes = WordHashes()
        for batch in small_parts(batches):
            grams = [ngram_set(t, n, hashes) for t in utf8_values(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("klass"), batch.column("nodes"), pa.array([_fingerprint(g) for g in grams], pa.int64()),
                 pa.array([len(g) for g in grams], pa.int64()), pa.array(map(sketch, grams), pa.binary())],
                ["klass", "nodes", "node", "size", "sketch"])

    def span(batch, rows):
        return sketched_links(batch.column("sketch").take(pa.array(rows)).to_pylist(),
                              batch.column("size").to_numpy()[rows], percent)

    sets = (candidates.select("klass", "nodes", "text")
            .mapInArrow(sketches, "klass long, nodes long, node long, size long, sketch binary"))
    return _block_links(sets, blocks_of(SKETCH_SETS), ["size", "sketch"], span)


def _exact_links(candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (u, v) between nodes whose sets are within the bound, a spanning set per block.

    ``candidates``: text, klass and nodes, the size of the class.
    """
    def sets(batches):
        hashes = WordHashes()
        for batch in small_parts(batches):
            grams = [ngram_set(t, n, hashes) for t in utf8_values(batch.column("text"))]
            offsets = np.cumsum([0, *map(len, grams)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("klass"), batch.column("nodes"), pa.array([_fingerprint(g) for g in grams], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(np.concatenate(grams).view(np.int64)))],
                ["klass", "nodes", "node", "grams"])

    def span(batch, rows):
        offsets, values = batch.column("grams").offsets.to_numpy(), batch.column("grams").values.to_numpy()
        return spanning_links([values[offsets[i]:offsets[i + 1]].view(np.uint64) for i in rows], percent)

    found = (candidates.select("klass", "nodes", "text")
             .mapInArrow(sets, "klass long, nodes long, node long, grams array<long>"))
    return _block_links(found, blocks_of(BLOCK_SETS), ["grams"], span)


def _members(described: DataFrame, klasses: DataFrame) -> DataFrame:
    """For each node of ``klasses`` (node, root) its class, the class's size and the document that stands for it."""
    sizes = klasses.groupBy("root").agg(F.count(F.lit(1)).alias("nodes"))
    stands = (described.filter("node IS NOT NULL").groupBy("node")
              .agg(F.min(F.struct("doc_id", "text_key")).alias("row")))
    return checkpointed(stands.join(klasses, "node").join(sizes, "root")
                        .select("node", F.col("row.doc_id").alias("member_id"), F.col("row.text_key").alias("member_key"),
                                F.col("root").alias("klass"), "nodes"))


def _with_text(docs: DataFrame, members: DataFrame) -> DataFrame:
    source, members = _read_sets(docs), checked_broadcast(members.drop("node"), KEY_ROWS)
    return source.join(members, (source.text_key == members.member_key)
                       & source.doc_id.eqNullSafe(members.member_id))


def near_duplicate_classes(docs: DataFrame, n: int = 5, percent: int = 80, shared_passages: bool = False) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id of every document.

    ``shared_passages`` says that many documents hold the same long passages.
    Candidates are then sifted first, which costs a shuffle of all n-grams; the
    result is the same.

    Two documents are linked when their sets of word ``n``-grams have a Jaccard
    similarity of at least ``percent`` hundredths; component_id is the smallest
    doc_id reachable by links, the document's own included. text_key is a hash
    of the text that tells repeated ids apart.
    """
    described = checkpointed(_describe(docs, n))
    before = F.lag("node").over(Window.partitionBy("part").orderBy("node"))
    sifted = _sift(docs, described, n, percent) if shared_passages else docs
    met = checkpointed(_part_table(sifted, n, percent).withColumn("before", before).filter("before != node")
                       .select("before", "node", F.shiftrightunsigned("part", 64 - BAND_BITS).alias("band")).distinct())
    # Candidates hang together within a size band only, so that sets of all sizes
    # that hold the same passage do not form one large class.
    u, v = F.xxhash64("before", "band"), F.xxhash64("node", "band")
    places = met.select(u.alias("place"), F.col("before").alias("node")).union(met.select(v, "node")).distinct()
    klasses = (connected_components(met.select(u.alias("u"), v.alias("v"))).withColumnRenamed("node", "place")
               .join(places, "place").select("node", "root"))

    members = _members(described, klasses)
    large = members.filter(F.col("nodes") > BLOCK_SETS)
    if not large.isEmpty():
        finer = connected_components(_possible_links(_with_text(docs, large), n, percent))
        small = members.filter(F.col("nodes") <= BLOCK_SETS).select("node", F.col("klass").alias("root"))
        members = _members(described, small.unionByName(finer))
    links = connected_components(_exact_links(_with_text(docs, members), n, percent))

    # From nodes to documents: the smallest id of a node, then of its class.
    nodes = (described.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least_id"))
             .join(links, "node", "left").withColumn("root", F.coalesce("root", "node")))
    named = nodes.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return (described.join(nodes.join(named, "root").select("node", "component_id"), "node", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate class, the one with the smallest doc_id, with all columns.

    Documents without words all stay, and so do rows that repeat a doc_id with
    its text and classes without any doc_id: remove exact copies first.
    """
    judged = near_duplicate_classes(docs, n, percent, shared_passages=True)
    dropped = checked_broadcast(judged.filter("n_shingles > 0 AND NOT doc_id <=> component_id")
                                .select(F.col("doc_id").alias("_near_id"), F.col("text_key").alias("_near_key"))
                                .distinct(), KEY_ROWS, materialize=True)
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_near_id"))
                     & (F.xxhash64("text") == F.col("_near_key")), "left_anti")
