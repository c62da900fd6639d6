"""Near-duplicate texts by a similarity join in the Jaccard metric space of shingle sets.

Two texts link when their sets share ``SIMILARITY`` percent of their union.
Texts with equal sets form a class, and only classes are compared.

1. Regions. Unrelated texts all lie at distance 1 from each other, so pivots
   drawn at random would not part them. Classes therefore meet first by the
   least elements of their sets under random orders: ``BANDS`` times ``ROWS``
   orders bring two classes at the link distance together with a chance of
   misses of 3 in 10 billion. The smallest id of each meeting is its pivot.
2. Every member's exact distance to its pivot is computed. Most links, and all
   that matter in a plain group of copies, are found here.
3. Where a region still holds several components, its members are dealt into
   rings by their distance from the pivot. By the triangle inequality only
   members whose distances differ by at most the link distance can link, so
   each is replicated to the rings that this window reaches. Members of the
   region's main component are not compared with each other. Large rings are
   joined in blocks of ``BLOCK`` members.
4. Rings are joined twice: first on short marks of the sets, which tell the
   members that may have a partner, then exactly on the sets of those alone.
   Marks miss a link at the link distance with a chance of 2 in a billion.

Texts without words, and null texts, link with nothing. Rows without an id take
no part. Repeated ids are one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.llm import shingles
from carepath.llm.components import components
from carepath.llm.tokens import slices
from carepath.operators.joins import bounded_broadcast
from carepath.sources.store import materialize

SIMILARITY = 75
BANDS, ROWS = 40, 3
BLOCK = 4096
# One byte of the least element under each of MARKS orders; a link at SIMILARITY agrees in 192 of them on average.
MARKS, LIKELY = 256, 149
RADIUS = 1 - SIMILARITY / 100


def similar(shared, a, b):
    """True when sets of ``a`` and ``b`` elements that share ``shared`` link."""
    return 100 * shared >= SIMILARITY * (a + b - shared)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's fingerprint ``f1``, ``f2`` and its ``bands`` (null if empty)."""
    orders = shingles.odd_numbers(BANDS * ROWS, 7)
    within = shingles.odd_numbers(ROWS, 8)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1 << 21):
            sets = shingles.text_sets(b.column("text"))
            full = [s for s in sets if len(s)]
            keys = np.empty((0, BANDS), np.uint64)
            if full:
                least = shingles.least_hashes(full, orders).reshape(-1, BANDS, ROWS)
                keys = shingles.mixed((least * within).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            rows = iter(keys)
            bands = [next(rows) if len(s) else np.empty(0, np.uint64) for s in sets]
            prints = [[np.add.reduce(f(s), dtype=np.uint64) for s in sets] for f in (shingles.mixed, lambda s: shingles.mixed(~s))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 *(pa.array(np.array(p, np.uint64).view(np.int64)) for p in prints), shingles.id_lists(bands)],
                ["doc_id", "n_shingles", "f1", "f2", "bands"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(sketch, "doc_id long, n_shingles long, f1 long, f2 long, bands array<long>"))


def sets_of(docs: DataFrame) -> DataFrame:
    """The shingle ``set`` of each text and its ``marks``, with the columns ``id``, ``leads`` and ``again`` of ``docs``."""
    orders = shingles.odd_numbers(MARKS, 9)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1 << 21):
            sets = shingles.text_sets(b.column("text"))
            full = [s for s in sets if len(s)]
            least = iter(shingles.mixed(shingles.least_hashes(full, orders)).astype(np.uint8) if full else ())
            marks = [next(least).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([*map(b.column, ("id", "leads", "again")), shingles.id_lists(sets), pa.array(marks, pa.binary())],
                                             ["id", "leads", "again", "set", "marks"])

    return docs.select("id", "leads", "again", "text").mapInArrow(collect, "id long, leads boolean, again boolean, set array<long>, marks binary")


def regions(classes: DataFrame) -> DataFrame:
    """Pairs of a ``pivot`` and a member ``id`` of its region."""
    # Dealt once by band, for both the pivots and the join with them.
    met = classes.select("id", F.explode("bands").alias("band")).repartition("band")
    pivots = met.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last").drop("last")
    return met.join(pivots, "band").filter("id > pivot").select("pivot", "id").distinct()


def ring_groups(members: DataFrame, folder: str) -> DataFrame:
    """Deal the members of regions into groups (``pivot``, ``ring``, ``a``, ``b``) in which each ``probe`` meets the rest.

    ``members`` has ``pivot``, ``id``, ``distance`` and ``component``.
    """
    ring = F.floor(F.col("distance") / RADIUS).cast("int")
    size = members.groupBy("pivot", "component").agg(F.count("*").alias("rows"))
    main = size.groupBy("pivot").agg(F.max_by("component", F.struct("rows", "component")).alias("main"),
                                     F.sum("rows").alias("members"), F.max("rows").alias("most"))
    parts = lambda rows: F.greatest(F.lit(1), F.ceil(rows / BLOCK)).cast("int")
    dealt = (members.join(main, "pivot")
             .withColumns({"lone": F.col("component") != F.col("main"), "across": parts(F.col("members")),
                           "down": parts(F.col("members") - F.col("most"))}))
    dealt = materialize(dealt, folder, "dealt")  # read three times below
    every = lambda n: F.sequence(F.lit(0), n - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    # The tolerance keeps rounding from hiding a partner that lies exactly at the link distance.
    reach = lambda sign: F.floor((F.col("distance") + sign * (RADIUS + 1e-9)) / RADIUS).cast("int")
    asked = dealt.filter("lone").select("pivot", ring.alias("ring")).distinct()
    hosts = (dealt.withColumn("ring", F.explode(F.sequence(reach(-1), reach(1))))
             .join(asked, ["pivot", "ring"], "left_semi").withColumn("a", own(F.col("across")))
             .withColumn("b", F.explode(every(F.col("down")))).withColumn("probe", F.lit(False)))
    probes = (dealt.filter("lone").withColumn("ring", ring).withColumn("b", own(F.col("down")))
              .withColumn("a", F.explode(every(F.col("across")))).withColumn("probe", F.lit(True)))
    columns = ["pivot", "ring", "a", "b", "probe", "id", "distance", "component"]
    return hosts.select(columns).unionByName(probes.select(columns))


def likely_members(groups: DataFrame, marks: DataFrame) -> DataFrame:
    """``pivot`` and ``id`` of the members whose ``marks`` largely agree with those of another component's member."""
    def compare(group: pa.Table) -> pa.Table:
        ids, comps, probe = (group.column(c).to_numpy() for c in ("id", "component", "probe"))
        each = np.frombuffer(b"".join(group.column("marks").to_pylist()), np.uint8).reshape(-1, MARKS)
        host, found = np.flatnonzero(~probe), np.zeros(len(ids), bool)
        by_order, host_comps = np.ascontiguousarray(each[host].T), comps[host]
        for i in np.flatnonzero(probe):
            near = ((by_order == each[i][:, None]).sum(axis=0, dtype=np.uint16) >= LIKELY) & (host_comps != comps[i])
            found[host[near]] = True
            found[i] |= near.any()
        return group.select(["pivot", "id"]).filter(pa.array(found))

    return (groups.drop("distance").join(marks, "id").groupBy("pivot", "ring", "a", "b")
            .applyInArrow(compare, "pivot long, id long").distinct())


def join_rings(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of different components; ``sets`` has the shingle ``set`` of each ``id``."""
    def join(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, comps, probe, away = (group.column(c).to_numpy() for c in ("id", "component", "probe", "distance"))
        sets = list(shingles.list_values(group.column("set").chunk(0)))
        host = np.flatnonzero(~probe)
        links = []
        if len(host):
            sizes = np.array([len(sets[i]) for i in host])
            elements, owner = np.concatenate([sets[i] for i in host]), np.repeat(np.arange(len(host)), sizes)
            order = np.argsort(elements, kind="stable")
            elements, owner = elements[order], owner[order]
            for i in np.flatnonzero(probe):
                first, last = np.searchsorted(elements, sets[i]), np.searchsorted(elements, sets[i], "right")
                shared = np.bincount(np.concatenate([owner[a:b] for a, b in zip(first, last)]), minlength=len(host))
                found = similar(shared, len(sets[i]), sizes) & (comps[host] != comps[i]) & (np.abs(away[host] - away[i]) <= RADIUS + 1e-9)
                # One link to each component is enough to connect it.
                links += [(ids[i], ids[host[j]]) for j in {comps[host[j]]: j for j in np.flatnonzero(found)}.values()]
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return groups.join(sets, "id").groupBy("pivot", "ring", "a", "b").applyInArrow(join, "u long, v long")


def near_duplicates(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links reach) of every document.

    ``docs`` has ``doc_id`` and ``text``. Intermediate tables are kept in
    ``folder``, which all machines share.
    """
    sketched = materialize(sketches(docs), folder, "sketches")
    prints = ["n_shingles", "f1", "f2"]
    classes = (sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(prints)
               .agg(F.min_by(F.struct(F.col("doc_id").alias("id"), "bands"), "doc_id").alias("first")).select(*prints, "first.*"))
    classes = materialize(classes, folder, "classes")
    members = sketched.drop("bands").join(classes.drop("bands"), prints, "left")
    pairs = materialize(regions(classes), folder, "regions")
    # Sets are read by pivot and by member; only an id that several rows share must be made one first.
    again = sketched.groupBy("doc_id").count().select("doc_id", (F.col("count") > 1).alias("again"))
    wanted = (pairs.select(F.explode(F.array(F.struct(F.col("pivot").alias("id"), F.lit(True).alias("leads")),
                                             F.struct("id", F.lit(False).alias("leads")))).alias("end")).select("end.*")
              .groupBy("id").agg(F.max("leads").alias("leads")).join(again.withColumnRenamed("doc_id", "id"), "id"))
    wanted = materialize(wanted, folder, "compared")
    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(bounded_broadcast(wanted, wanted.count()), "id")
    sets = materialize(sets_of(chosen), folder, "sets")
    shared_ids = sets.filter("again").groupBy("id").agg(F.min(F.struct("leads", "again", "set", "marks")).alias("one")).select("id", "one.*")
    sets = sets.filter("NOT again").unionByName(shared_ids)

    pivot_sets = sets.filter("leads").select(F.col("id").alias("pivot"), F.col("set").alias("pivot_set"))
    measured = (pairs.join(sets.select("id", "set"), "id").join(pivot_sets, "pivot")
                .select("pivot", "id", F.size("set").alias("n"), F.size("pivot_set").alias("n_pivot"),
                        F.size(F.array_intersect("set", "pivot_set")).alias("shared")))
    measured = materialize(measured, folder, "distances")
    links = measured.filter(similar(F.col("shared"), F.col("n"), F.col("n_pivot"))).select(F.col("id").alias("u"), F.col("pivot").alias("v"))
    first = components(links, folder, "first")

    distance = 1 - F.col("shared") / (F.col("n") + F.col("n_pivot") - F.col("shared"))
    placed = (measured.select("pivot", "id", distance.alias("distance")).join(first.withColumnRenamed("u", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    open_ = placed.groupBy("pivot").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b").select("pivot")
    met = materialize(placed.join(open_, "pivot"), folder, "open")
    likely = likely_members(ring_groups(met, f"{folder}/marked"), sets.select("id", "marks"))
    close = materialize(met.join(likely, ["pivot", "id"], "left_semi"), folder, "likely")
    more = materialize(join_rings(ring_groups(close, f"{folder}/exact"), sets.select("id", "set")), folder, "ring-links")
    final = components(first.select("u", F.col("component").alias("v")).unionByName(more), folder, "final")
    return (members.join(final, members["id"] == final["u"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id")))
