"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines are within ``k`` edits if and only if inserting ``k`` gaps into each, where a gap deletes one
token or none, can make them equal. Every such variant of a line is hashed to a join key. Lines are joined
on that key, their edit distance is verified, and the earliest is kept. A key encodes its gap positions,
so all lines that share it are near-duplicates, and each only needs to be paired with the earliest one.

Each gap has about twice as many choices as the line has tokens, so three cheap, lossless pruning steps
run first. Exact duplicates are matched on a digest of the whole line. ``k`` edits leave at least one of
``k + 1`` segments intact, so only lines that share a segment with a different line need variants.
Finally, two lines need no gap in their common prefix or suffix, so with multiple gaps the first and last
are placed only at *branch points*: positions where a line's prefix or suffix diverges from another's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.frames import select_columns, aggregate_by
from rxledger.functions.joins import lookup_join, bloom_prefilter
from rxledger.functions.scratch import materialise
from rxledger.llm.arrays import (
    RollingHash,
    lengths_to_offsets,
    digest_segments,
    mix64,
    mark_run_starts,
    expand_segment_indices,
    to_list_array,
)
from rxledger.llm.parcels import Batches, EntryArrays, Exchange, iter_blocks
from rxledger.llm.tasks import map_batches, map_partitions, sanitise_text
from rxledger.llm.text import Tokens, spaced_words

# A line's location. Field order defines the sort order; version distinguishes texts that share a doc_id.
LOCATION_ARROW_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int64())]
)
LOCATION_SQL_TYPE = "struct<doc_id: long, version: long, line: long>"
PAIRS_SCHEMA = f"place {LOCATION_SQL_TYPE}, earlier {LOCATION_SQL_TYPE}"
VARIANTS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class LineDeduplicator:
    """Finds lines that are within ``max_edits`` edits of an earlier line in any document.

    An edit inserts, deletes or replaces one token: a word, or a character with ``units=text.characters``.
    Lines with fewer than ``min_units`` tokens must match exactly, since an edit would change most of the line.
    Lines are ordered by ``doc_id``, then by position. An earlier line counts even if it is itself removed.

    Lines are compared in full regardless of length, and lines without tokens are always kept. Rows with the
    same id and text are treated as one document. Different texts that share an id are ordered by their hash.
    Rows with a null id or text are ignored, and empty input gives empty output. Other columns are not
    read and may have any names.
    """

    max_edits: int = 2
    min_units: int = 6
    units: Callable[[pa.Array], Tokens] = spaced_words

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_units:
            raise ValueError("max_edits must be at least 0 and less than min_units")

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return each duplicate's location (``place``), an ``earlier`` match's location, and the ``edits`` between them."""
        texts_df = documents.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
            F.col("doc_id").cast("long"),
            F.xxhash64("text").alias("version"),
            sanitise_text("text").alias("text"),
        )
        schema = f"place {LOCATION_SQL_TYPE}, length long, digest binary, mark long, segments array<long>"
        lines_df = materialise(map_batches(texts_df, self._describe_lines, schema))

        originals_df = aggregate_by(
            lines_df, ["digest"], earlier="min(place)", copies="count(*)"
        ).filter("copies > 1")
        originals_df = materialise(originals_df.drop("copies"))
        exact_matches_df = lookup_join(
            bloom_prefilter(lines_df, originals_df, ["digest"]),
            originals_df,
            ["digest"],
            "inner",
            like=lines_df,
        )
        candidates_df = self._with_text(self._sharing_a_segment(lines_df), texts_df)
        near_matches_df = self._verified(
            materialise(self._join_variants(candidates_df)), candidates_df
        )
        return select_columns(
            exact_matches_df.filter("earlier < place"), "place", "earlier", edits="0"
        ).union(near_matches_df)

    def clean(
        self,
        documents: DataFrame,
        count_as: str | None = None,
        drop_emptied: bool = False,
    ) -> DataFrame:
        """Return ``documents`` with duplicate lines removed from ``text``. Null text is preserved.

        ``count_as`` names a column to add or replace with the number of lines removed. With
        ``drop_emptied``, a document is dropped if removing lines leaves only whitespace.
        """
        doc_id_col, version_col, removed_col = (
            f"{name}_{uuid4().hex}" for name in ("doc_id", "version", "gone")
        )
        removals_df = (
            self.repeats(documents)
            .groupBy("place.doc_id", "place.version")
            .agg(F.collect_set("place.line"))
        )
        join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
            F.xxhash64("text") == F.col(version_col)
        )
        joined_df = documents.join(
            materialise(removals_df.toDF(doc_id_col, version_col, removed_col)),
            join_condition,
            "left",
        )

        is_unchanged = F.col(removed_col).isNull()
        retained_lines_sql = _bind_lines(
            f"transform(array_except(sequence(0L, size(lines) - 1L), {removed_col}), n -> lines[int(n)])"
        )
        deduplicated_text = F.array_join(F.expr(retained_lines_sql), "\n")
        cleaned_df = joined_df.withColumn(
            "text", F.when(is_unchanged, F.col("text")).otherwise(deduplicated_text)
        )
        if count_as:
            cleaned_df = cleaned_df.withColumn(
                count_as,
                F.when(is_unchanged, 0).otherwise(F.size(removed_col)).cast("long"),
            )
        if drop_emptied:
            cleaned_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        return cleaned_df.drop(doc_id_col, version_col, removed_col)

    def _describe_lines(self, batch: pa.RecordBatch) -> dict:
        tokens = self.units(batch["text"])
        newline_positions = np.flatnonzero(tokens.data == ord("\n"))
        row_indices, line_numbers = expand_segment_indices(
            np.diff(np.searchsorted(newline_positions, tokens.text_bounds))
        )
        lengths = np.diff(np.searchsorted(tokens.starts, newline_positions), prepend=0)
        row_indices, line_numbers, lengths = (
            column[lengths > 0] for column in (row_indices, line_numbers, lengths)
        )
        offsets = lengths_to_offsets(lengths)
        rolling_hash = RollingHash(tokens.hashes)

        allows_edits = (lengths >= self.min_units) & (self.max_edits > 0)
        segment_keys = compute_segment_keys(
            rolling_hash,
            offsets[:-1][allows_edits],
            lengths[allows_edits],
            self.max_edits,
        )
        segment_keys.sort(axis=1)
        is_distinct = np.diff(segment_keys, axis=1, prepend=~segment_keys[:, :1]) != 0
        key_counts = np.zeros(len(lengths), np.int64)
        key_counts[allows_edits] = is_distinct.sum(axis=1)
        digest = digest_segments(
            mix64(tokens.hashes ^ mix64(expand_segment_indices(lengths)[1])), offsets
        )
        return {
            "place": _build_locations(
                batch["doc_id"].to_numpy()[row_indices],
                batch["version"].to_numpy()[row_indices],
                line_numbers,
            ),
            "length": lengths,
            "digest": digest,
            "mark": np.frombuffer(
                digest.buffers()[2] or b"", np.int64, 2 * len(digest)
            )[::2],
            "segments": to_list_array(
                segment_keys[is_distinct], lengths_to_offsets(key_counts)
            ),
        }

    def _sharing_a_segment(self, lines_df: DataFrame) -> DataFrame:
        """Return the first location of each line sharing a segment with a different line. ``mark`` is half the digest."""
        segments_df = lines_df.withColumn("segment", F.explode("segments"))
        shared_df = aggregate_by(
            segments_df, ["segment"], is_shared="min(mark) != max(mark)"
        ).filter("is_shared")
        shared_df = materialise(shared_df.select("segment"))
        candidates_df = lookup_join(
            bloom_prefilter(segments_df, shared_df, ["segment"]),
            shared_df,
            ["segment"],
            "left_semi",
            like=segments_df,
        )
        return materialise(
            aggregate_by(
                candidates_df, ["digest", "length"], place="min(place)"
            ).select("place.*", "length")
        )

    def _with_text(self, lines_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Join each line to its text, returning ``place``, ``length`` and ``text``."""
        doc_key = ["doc_id", "version"]
        line_key = ["doc_id", "version", "line"]
        exploded_df = bloom_prefilter(texts_df, lines_df, doc_key).select(
            *doc_key, F.posexplode(F.split("text", "\n")).alias("line", "text")
        )
        line_texts_df = bloom_prefilter(
            select_columns(exploded_df, *doc_key, "text", line="bigint(line)"),
            lines_df,
            line_key,
        ).dropDuplicates(line_key)
        return materialise(
            select_columns(
                line_texts_df.join(lines_df, line_key),
                "length",
                "text",
                place="struct(doc_id, version, line)",
            )
        )

    def _with_forks(self, lines_df: DataFrame) -> DataFrame:
        """Add each line's branch points: where shared prefixes end (``heads``) and shared suffixes start (``tails``)."""

        def compute_affixes(batch: pa.RecordBatch) -> dict:
            tokens = self.units(batch["text"])
            affix_keys, adjacent_tokens = (
                to_list_array(array.ravel(), 2 * tokens.bounds)
                for array in compute_prefix_suffix_keys(tokens)
            )
            return {
                "place": batch["place"],
                "stretch": affix_keys,
                "beyond": adjacent_tokens,
            }

        affixes_df = map_batches(
            lines_df,
            compute_affixes,
            f"place {LOCATION_SQL_TYPE}, stretch array<long>, beyond array<long>",
        )
        continuations_df = affixes_df.select(
            F.inline(F.arrays_zip("stretch", "beyond"))
        )
        branch_keys_df = aggregate_by(
            continuations_df, ["stretch"], is_fork="min(beyond) != max(beyond)"
        ).filter("is_fork")
        branch_keys_df = materialise(branch_keys_df.select("stretch"))
        line_affixes_df = affixes_df.select(
            "place", F.posexplode("stretch").alias("number", "stretch")
        )
        line_affixes_df = materialise(
            bloom_prefilter(line_affixes_df, branch_keys_df, ["stretch"])
        )
        branch_points_df = aggregate_by(
            lookup_join(
                line_affixes_df,
                branch_keys_df,
                ["stretch"],
                "left_semi",
                like=line_affixes_df,
            ),
            ["place"],
            heads="collect_list(number div 2 + 1) FILTER (WHERE number % 2 = 0)",
            tails="collect_list(number div 2) FILTER (WHERE number % 2 = 1)",
        )
        # All lines share the empty suffix.
        branch_exprs = {
            "heads": "coalesce(heads, array())",
            "tails": "coalesce(tails, array()) || array(length)",
        }
        return select_columns(
            lines_df.join(branch_points_df, "place", "left"),
            "place",
            "length",
            "text",
            **branch_exprs,
        )

    def _join_variants(self, lines_df: DataFrame) -> DataFrame:
        """Pair each line with the earliest line that shares each of its variant keys.

        Each block sends only its earliest line for a variant to that variant's bucket. The rest are paired
        map-side and shuffled under a per-pair key, so even a variant shared by a billion lines causes no skew.
        """
        variants_per_line, branch_cols = "2 * length + 1", ()
        if (inner_gaps := self.max_edits - 2) >= 0:
            lines_df, branch_cols = materialise(self._with_forks(lines_df)), (
                "heads",
                "tails",
            )
            outer_choices = "4D * (size(heads) + 1) * (size(tails) + 1)"
            variants_per_line = f"{outer_choices} * power({variants_per_line}, {inner_gaps}) / {math.factorial(inner_gaps)}"
        estimated_variants = (
            aggregate_by(
                lines_df, [], variants=f"coalesce(sum({variants_per_line}), 0)"
            )
            .first()
            .variants
        )
        exchange = Exchange(estimated_variants, np.uint64, np.int64, np.int64, np.int64)

        def generate_variants(batches: Batches) -> Iterator[EntryArrays]:
            for batch in batches:
                tokens, locations = self.units(batch["text"]), [
                    field.to_numpy() for field in batch["place"].flatten()
                ]
                branch_points = [batch[name] for name in branch_cols]
                for keys, row_indices in iter_variant_keys(
                    RollingHash(tokens.hashes),
                    tokens.bounds,
                    self.max_edits,
                    branch_points,
                ):
                    yield keys, *(field[row_indices] for field in locations)

        def combine_map_side(batches: Batches) -> Iterator[EntryArrays]:
            for keys, *locations in iter_blocks(generate_variants(batches)):
                first_indices, later, earlier = find_first_occurrences(keys, locations)
                pair_keys = mix64(
                    mix64(keys[later] ^ mix64(locations[0][later]))
                    ^ mix64(locations[2][later])
                )
                for shuffle_keys, indices in (
                    (keys[first_indices], first_indices),
                    (pair_keys, later),
                    (pair_keys, earlier),
                ):
                    yield shuffle_keys, shuffle_keys, *(
                        field[indices] for field in locations
                    )

        def emit_pairs(batches: Batches) -> Batches:
            for keys, *locations in exchange.receive(batches):
                _, *pair_indices = find_first_occurrences(keys, locations)
                later, earlier = (
                    _build_locations(*(field[indices] for field in locations))
                    for indices in pair_indices
                )
                yield pa.record_batch({"place": later, "earlier": earlier})

        return map_partitions(
            exchange.send(lines_df, combine_map_side), emit_pairs, PAIRS_SCHEMA
        ).distinct()

    def _verified(self, pairs_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        def compute_edit_distances(batch: pa.RecordBatch) -> dict:
            tokenised_columns = [
                self.units(batch[name]) for name in ("text", "earlier_text")
            ]
            line_pairs = zip(
                *(
                    np.split(tokens.hashes, tokens.bounds[1:-1])
                    for tokens in tokenised_columns
                )
            )
            edits = pa.array(
                [
                    edit_distance(left, right, self.max_edits)
                    for left, right in line_pairs
                ],
                pa.int32(),
            )
            return {
                "place": batch["place"],
                "earlier": batch["earlier"],
                "edits": edits,
            }

        earlier_lines_df = select_columns(
            lines_df, earlier="place", earlier_text="text"
        )
        pairs_df = lookup_join(
            pairs_df.join(lines_df, "place"),
            earlier_lines_df,
            ["earlier"],
            "inner",
            like=pairs_df,
        )
        distances_df = map_batches(
            pairs_df, compute_edit_distances, f"{PAIRS_SCHEMA}, edits int"
        )
        matches_df = aggregate_by(
            distances_df.filter(f"edits <= {self.max_edits}"),
            ["place"],
            first="min(struct(earlier, edits))",
        )
        return matches_df.select("place", "first.*")


def compute_segment_keys(
    rolling_hash: RollingHash, starts: np.ndarray, lengths: np.ndarray, max_edits: int
) -> np.ndarray:
    """Return a row of blocking keys per line, such that lines within ``max_edits`` edits share a key.

    For each possible length of a match no longer than the line, the keys cover the substrings to which
    the match's intact segment could have shifted (Li, Deng, Wang and Feng, 2011). Segment boundaries use
    the length rounded down to its three leading bits, with the last segment aligned to the end of the
    line, so that similar lengths mostly produce the same keys.
    """
    keys, ends = [], starts + lengths
    for length_diff in range(max_edits + 1):
        dropped_bits = np.maximum(np.frexp(lengths - length_diff)[1] - 3, 0)
        rounded_lengths = (lengths - length_diff) >> dropped_bits << dropped_bits
        for segment in range(max_edits + 1):
            boundaries = [
                starts + rounded_lengths * i // (max_edits + 1)
                for i in (segment, segment + 1)
            ]
            salt = mix64(rounded_lengths * (max_edits + 1) + segment)
            for shift in (
                range(-segment, segment + 1)
                if segment < max_edits
                else [lengths - rounded_lengths]
            ):
                keys.append(
                    mix64(
                        rolling_hash.of(
                            *(
                                np.clip(boundary + shift, starts, ends)
                                for boundary in boundaries
                            )
                        )
                        + salt
                    )
                )
    return np.stack(keys, axis=1)


def compute_prefix_suffix_keys(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's inclusive prefix and suffix keys, and its next and previous token hashes (0 if none)."""
    rolling_hash = RollingHash(tokens.hashes)
    offsets = tokens.bounds
    positions = np.arange(len(tokens.hashes))
    starts, ends = (
        np.repeat(boundaries, np.diff(offsets))
        for boundaries in (offsets[:-1], offsets[1:])
    )
    keys = rolling_hash.of(starts, positions + 1), mix64(
        rolling_hash.of(positions, ends)
    )
    adjacent_tokens = np.roll(tokens.hashes, -1) * (positions + 1 < ends), np.roll(
        tokens.hashes, 1
    ) * (positions > starts)
    return np.stack(keys, axis=1), np.stack(adjacent_tokens, axis=1)


def iter_variant_keys(
    rolling_hash: RollingHash,
    offsets: np.ndarray,
    num_gaps: int,
    branch_points: Sequence[pa.ListArray] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the key and line index of every variant with ``num_gaps`` gaps, in chunks of bounded size.

    With two or more gaps, ``branch_points`` can restrict, per line, where the first starts and the last ends.
    The first gap may always be at the start of the line, and the last may always directly follow the previous one.
    """
    branch_points_by_gaps_left = dict(zip((num_gaps, 1), branch_points))

    def place_gaps(
        keys: np.ndarray, line_indices: np.ndarray, starts: np.ndarray, gaps_left: int
    ) -> Iterator:
        ends = offsets[line_indices + 1]
        if not gaps_left:
            yield mix64(keys + rolling_hash.of(starts, ends)), line_indices
            return
        # The next gap can precede a token, delete a token, or follow the last token.
        allowed_positions = branch_points_by_gaps_left.get(gaps_left)
        choice_counts = (
            2 * (ends - starts) + 1
            if allowed_positions is None
            else 2 * allowed_positions.value_lengths().to_numpy()[line_indices] + 2
        )
        chunk_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(choice_counts) // VARIANTS_AT_ONCE)
        )[1:]
        for chunk in np.split(np.arange(len(line_indices)), chunk_starts):
            parents, choices = expand_segment_indices(choice_counts[chunk])
            parents, (steps, deleted) = chunk[parents], np.divmod(choices, 2)
            gap_starts = starts[parents] + steps
            if allowed_positions is not None:
                is_at_branch = steps > 0
                branch_lines = line_indices[parents[is_at_branch]]
                branch_positions = allowed_positions.values.to_numpy()[
                    allowed_positions.offsets.to_numpy()[branch_lines]
                    + steps[is_at_branch]
                    - 1
                ]
                gap_starts[is_at_branch] = (
                    offsets[branch_lines]
                    + branch_positions
                    - deleted[is_at_branch] * (gaps_left == 1)
                )
                in_bounds = (starts[parents] <= gap_starts) & (
                    gap_starts + deleted <= ends[parents]
                )
                parents = parents[in_bounds]
                gap_starts = gap_starts[in_bounds]
                deleted = deleted[in_bounds]
            prefix_keys = mix64(
                keys[parents] + rolling_hash.of(starts[parents], gap_starts)
            )
            yield from place_gaps(
                prefix_keys, line_indices[parents], gap_starts + deleted, gaps_left - 1
            )

    num_lines = len(offsets) - 1
    return place_gaps(
        np.zeros(num_lines, np.uint64), np.arange(num_lines), offsets[:-1], num_gaps
    )


def find_first_occurrences(
    keys: np.ndarray, locations: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each key's first entry, of duplicates at later locations, and of each duplicate's first entry."""
    order = np.argsort(keys)
    is_new_key = mark_run_starts(keys[order])
    duplicates = order[~(is_new_key & np.append(is_new_key[1:], True))]
    duplicates = duplicates[
        np.lexsort([column[duplicates] for column in (*reversed(locations), keys)])
    ]
    is_first = mark_run_starts(keys[duplicates])
    later = duplicates[~is_first]
    earlier = duplicates[is_first][np.cumsum(is_first) - 1][~is_first]
    location_differs = np.any(
        [field[later] != field[earlier] for field in locations], axis=0
    )
    return (
        np.delete(np.arange(len(keys)), later),
        later[location_differs],
        earlier[location_differs],
    )


def edit_distance(left: np.ndarray, right: np.ndarray, max_distance: int) -> int:
    """Return the Levenshtein distance between two sequences, capped at ``max_distance + 1``."""
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    if not mismatches.size:
        return min(abs(len(left) - len(right)), max_distance + 1)
    if not max_distance:
        return 1
    first_mismatch = mismatches[0]
    return 1 + min(
        edit_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_distance - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def _build_locations(
    doc_ids: np.ndarray, versions: np.ndarray, line_numbers: np.ndarray
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [doc_ids, versions, line_numbers], fields=list(LOCATION_ARROW_TYPE)
    )


def _bind_lines(expression: str) -> str:
    """Wrap a SQL expression that references ``lines`` so that the text is split only once."""
    return f"transform(array(split(text, '\\n')), lines -> {expression})[0]"
