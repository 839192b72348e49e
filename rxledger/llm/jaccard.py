"""Exact Jaccard similarity self-join on word shingles, using size-banded tiles and bitmap signatures.

Each step prunes only candidates that provably cannot reach the threshold.

1. Documents with identical shingle sets are deduplicated to one representative. A set is pruned if too
   many of its shingles occur nowhere else, which is the case for most of any corpus.
2. Similar sets have similar sizes and share one of their rarest shingles (length and prefix filtering). So
   a set is assigned to one *tile* (bucket) per prefix shingle, in its own size band and in the band below.
3. Within a tile, the Hamming distance between two signatures is at most the size of the sets' symmetric
   difference. One bit count thus gives an upper bound on their overlap (Sandes, Teodoro and Melo, 2020).
4. The few remaining candidate pairs are verified by intersecting their sorted shingle arrays.

Grouping needs only enough edges to connect each component. Each set is first compared with its tile's
anchor (its most typical member), and then only with members it is not yet connected to. A million
near-duplicates cost about a million comparisons, and a skewed tile is split into a grid of bounded cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import with_columns, select_columns, aggregate_by
from rxledger.functions.joins import lookup_join, semi_join, bloom_prefilter, anti_join
from rxledger.functions.scratch import materialise
from rxledger.llm.arrays import from_list_array
from rxledger.llm.components import connected_components
from rxledger.llm.shingles import (
    count_unshared_shingles,
    compute_set_digests,
    compute_set_signatures,
)
from rxledger.llm.tasks import map_batches, sanitise_text

TILE_KEYS = ["shingle", "band"]


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Only ``doc_id`` and the full ``text`` are read, so other columns may have any names. A null or blank
    text matches nothing. Rows with a null id are ignored. Rows that share an id are treated as one
    document, and if their texts differ, the largest set is used. The threshold is inclusive, ties are
    broken by the smallest id, and empty input gives empty output.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_words: int = 16
    # Maximum number of sets along either side of a cell in a tile's grid.
    cell_side: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.signature_words, self.cell_side) < 1
        ):
            raise ValueError(
                "percent must lie in 1 to 100, and the other settings must be positive"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its component."""
        return self._grouped(documents).selectExpr(
            "doc_id", "size AS n_shingles", "component_id"
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and each ``doc_id`` with its set's ``representative``.

        Each pair consists of two representative ids, ``one`` < ``other``, and their ``similarity``.
        """
        members, sets = self._contenders(documents)
        entries = self._tiles(sets).withColumn("group", F.col("doc_id"))
        matches = self._intersect(self._across_groups(entries, sets), sets)
        return matches, members.select("doc_id", "representative")

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Deduplicate ``documents`` to one unchanged row per group, by smallest id. Rows with a null id are kept."""
        duplicates = materialise(
            self._grouped(documents).filter("doc_id != component_id OR deliveries > 1")
        )
        deduplicated = semi_join(
            documents, duplicates.filter("doc_id = component_id"), ["doc_id"]
        ).dropDuplicates(["doc_id"])
        return anti_join(documents, duplicates, ["doc_id"]).union(deduplicated)

    def _grouped(self, documents: DataFrame) -> DataFrame:
        members, sets = self._contenders(documents)
        entries = self._tiles(sets)
        anchor_components = connected_components(
            self._intersect(self._with_anchors(entries, sets), sets).select(
                "one", "other"
            )
        )
        entries = entries.join(
            anchor_components.toDF("doc_id", "component"), "doc_id", "left"
        )
        entries = materialise(
            with_columns(entries, group="coalesce(component, doc_id)").drop(
                "anchor", "component"
            )
        )
        cross_group_matches = self._intersect(self._across_groups(entries, sets), sets)
        components = connected_components(
            anchor_components.union(cross_group_matches.select("one", "other"))
        )
        grouped = lookup_join(
            members, components.toDF("representative", "component"), ["representative"]
        )
        return with_columns(grouped, component_id="coalesce(component, representative)")

    def _contenders(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all documents with their representatives, and the sets and signatures of the match candidates."""
        texts = documents.filter("doc_id IS NOT NULL")
        texts = texts.select(
            F.col("doc_id").cast("long"), sanitise_text("text").alias("text")
        )
        digests = compute_set_digests(texts, self.shingle_words)
        digests = aggregate_by(
            digests,
            ["doc_id"],
            largest="max(struct(size, digest))",
            deliveries="count(*)",
        )
        digests = materialise(digests.select("doc_id", "deliveries", "largest.*"))
        digest_counts = aggregate_by(
            digests.filter("size > 0"),
            ["digest"],
            first="min(doc_id)",
            copies="count(*)",
        )
        members = lookup_join(digests, digest_counts.filter("copies > 1"), ["digest"])
        members = materialise(
            select_columns(
                members, *digests.columns, representative="coalesce(first, doc_id)"
            )
        )

        representatives = members.filter("doc_id = representative AND size > 0")
        totals = aggregate_by(
            representatives, [], documents="count(*)", shingles="coalesce(sum(size), 0)"
        ).first()
        representative_texts = anti_join(
            texts, members.filter("doc_id != representative"), ["doc_id"]
        )
        representatives = representatives.join(
            count_unshared_shingles(representative_texts, self.shingle_words, *totals),
            "doc_id",
            "left",
        )
        # Unshared shingles are counted across all rows that share an id, so the count cannot prune those documents.
        is_candidate = f"deliveries > 1 OR 100 * (size - coalesce(private, 0)) >= {self.percent} * size"
        candidates = materialise(
            representatives.filter(is_candidate).select("doc_id", "digest")
        )
        texts = (
            bloom_prefilter(texts, candidates, ["doc_id"])
            .join(candidates, "doc_id")
            .distinct()
        )
        return members, materialise(
            compute_set_signatures(texts, self.shingle_words, self.signature_words)
        )

    def _tiles(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and tile that could contain a match, with the tile's ``anchor``.

        With all shingles ordered from rare to common, ``remaining`` counts a set's shingles from the tile's
        shingle onwards. This bounds its overlap with any set whose first shared shingle is this one.
        """
        postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
        shared_shingles = materialise(
            aggregate_by(postings, ["shingle"], holders="count(*)").filter(
                "holders > 1"
            )
        )
        frequency_rank = "CAST(row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle) AS long)"
        shared_postings = lookup_join(postings, shared_shingles, ["shingle"], "inner")
        ranked = select_columns(
            shared_postings, "doc_id", "size", "shingle", remaining=frequency_rank
        )
        prefixes = materialise(
            ranked.filter(f"100 * remaining >= {self.percent} * size")
        )

        # Bands are slightly wider than a match's maximum size ratio, so rounding never puts a pair two bands apart.
        band = f"CAST(ln(size) / {math.log(101 / self.percent)}D AS int) - IF(at_home, 0, 1)"
        banded = with_columns(
            prefixes.withColumn("at_home", F.expr("explode(array(true, false))")),
            band=band,
        )
        anchor_expr = (
            "max(struct(at_home, remaining / size, ~doc_id, doc_id, size, remaining))"
        )
        tiles = aggregate_by(
            banded,
            TILE_KEYS,
            anchor=anchor_expr,
            smallest="min(size)",
            members="count(*)",
        )
        tiles = tiles.filter("members > 1 AND anchor.at_home")
        tiles = select_columns(
            tiles,
            *TILE_KEYS,
            "smallest",
            anchor="struct(anchor.doc_id, anchor.size, anchor.remaining)",
        )
        entries = lookup_join(banded, materialise(tiles), TILE_KEYS, "inner").filter(
            self._reaches("remaining", "size + smallest")
        )
        return materialise(entries.drop("smallest"))

    def _with_anchors(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Pair each set with the anchors of its tiles, keeping the pairs that pass the signature filter."""
        positional_filter = self._reaches(
            "least(remaining, anchor.remaining)", "size + anchor.size"
        )
        pairs = entries.filter(f"doc_id != anchor.doc_id AND {positional_filter}")
        pairs = select_columns(pairs, one="anchor.doc_id", other="doc_id").distinct()
        return (
            _join_pair_sets(pairs, sets, "struct(size, signature)")
            .filter(self._signatures_allow())
            .select("one", "other")
        )

    def _across_groups(self, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the pairs that share a tile, differ in ``group`` and pass the signature filter.

        A tile's largest group is compared only with the other groups, never with itself.
        """
        group_sizes = aggregate_by(entries, [*TILE_KEYS, "group"], members="count(*)")
        tiles = aggregate_by(
            group_sizes,
            TILE_KEYS,
            largest="max(struct(members, `group`))",
            members="sum(members)",
        )
        tiles = select_columns(
            tiles.filter("members > largest.members"),
            *TILE_KEYS,
            main="largest.group",
            height=f"ceil((members - largest.members) / {self.cell_side})",
            width=f"ceil(members / {self.cell_side})",
        )
        tiles = materialise(tiles)
        entries = lookup_join(
            bloom_prefilter(entries, tiles, TILE_KEYS), tiles, TILE_KEYS, "inner"
        )
        entries = entries.join(sets.select("doc_id", "signature"), "doc_id")
        entry = "struct(doc_id, `group`, at_home, size, remaining, signature)"
        entries = materialise(
            select_columns(entries, *TILE_KEYS, "main", "height", "width", entry=entry)
        )

        salt = "pmod(hash(entry.doc_id), {})".format
        all_salts = "explode(sequence(0, {} - 1))".format
        probes = select_columns(
            entries.filter("entry.group != main"),
            *TILE_KEYS,
            y=salt("height"),
            x=all_salts("width"),
            a="entry",
        )
        targets = select_columns(
            entries,
            *TILE_KEYS,
            "main",
            y=all_salts("height"),
            x=salt("width"),
            b="entry",
        )
        pairs = (
            probes.join(targets, [*TILE_KEYS, "y", "x"])
            .filter(
                "(b.group = main OR a.group < b.group) AND (a.at_home OR b.at_home)"
            )
            .filter(self._reaches("least(a.remaining, b.remaining)", "a.size + b.size"))
            .filter(self._signatures_allow())
        )
        return select_columns(
            pairs, one="least(a.doc_id, b.doc_id)", other="greatest(a.doc_id, b.doc_id)"
        ).distinct()

    def _intersect(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify candidate pairs by exact set intersection and return those that meet the threshold."""

        def count_overlaps(batch: pa.RecordBatch) -> dict:
            set_pairs = list(
                zip(from_list_array(batch["a"]), from_list_array(batch["b"]))
            )
            overlaps = [
                np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
                for a, b in set_pairs
            ]
            return {
                "one": batch["one"],
                "other": batch["other"],
                "overlap": np.array(overlaps, np.int64),
                "sizes": np.array([len(a) + len(b) for a, b in set_pairs], np.int64),
            }

        schema = "one long, other long, overlap long, sizes long"
        matches = map_batches(
            _join_pair_sets(pairs, sets, "shingles"), count_overlaps, schema
        )
        matches = matches.filter(self._reaches("overlap", "sizes"))
        return select_columns(
            matches, "one", "other", similarity="overlap / (sizes - overlap)"
        ).distinct()

    def _reaches(self, overlap: str, total_size: str) -> str:
        """Build an integer-only SQL predicate: ``overlap`` meets the threshold for two sets totalling ``total_size``."""
        return f"{100 + self.percent} * ({overlap}) >= {self.percent} * ({total_size})"

    def _signatures_allow(self) -> str:
        word_indices = range(self.signature_words)
        hamming_distance = " + ".join(
            f"bit_count(a.signature[{i}] ^ b.signature[{i}])" for i in word_indices
        )
        return self._reaches(
            f"(a.size + b.size - ({hamming_distance})) div 2", "a.size + b.size"
        )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame, set_expr: str) -> DataFrame:
    """Add ``set_expr`` for ``one`` and ``other`` as ``a`` and ``b``. Anchors can heavily skew the ``one`` join key."""
    pairs = materialise(pairs)
    with_other = pairs.join(select_columns(sets, other="doc_id", b=set_expr), "other")
    return lookup_join(
        with_other,
        select_columns(sets, one="doc_id", a=set_expr),
        ["one"],
        "inner",
        like=pairs,
    )
