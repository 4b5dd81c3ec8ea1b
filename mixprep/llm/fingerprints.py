"""Threshold-scaled sketches: every shingle hash below a fixed fraction of the hash range.

A sketch grows with its text, and all sketches sample the same shingles. So they merge by union,
and the share of a short text's hashes that a long text has too estimates containment, however
unequal the two are (Irber et al., "FracMinHash", 2022). All of it is built-in expressions.

A sketch is an ascending array of 63-bit hashes. A text so short that none is below the threshold
keeps its least hash instead, which tells it from other short texts but is unused in containment.
Such a row is flagged as ``too_short``, since its resemblance rests on that one hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    avg,
    coalesce,
    concat,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    xxhash64,
)

from mixprep.llm.ordering import with_previous_row
from mixprep.llm.shingles import evaluate_once, shingle_hashes, words
from mixprep.operators.joins import salted_join


@dataclass(frozen=True)
class ScaledSketch:
    """The parameters under which sketches are comparable, and the operations on such sketches.

    Attributes:
        scale: One in this many distinct shingles is retained.
        shingle_words: The words in a shingle. Case is ignored.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1:
            raise ValueError("The scale must be at least 1")

    @property
    def threshold(self) -> int:
        """The greatest hash that is retained."""
        return (1 << 63) // self.scale - 1

    def of_text(self, text: Column | str) -> Column:
        """The sketch of a whole text. That of a null, empty or blank text is empty."""
        hashes = shingle_hashes(words(lower(text)), self.shingle_words)
        return self._retained(
            transform(hashes, lambda hash_: shiftrightunsigned(hash_, 1))
        )

    def with_sketch(self, documents: DataFrame) -> DataFrame:
        """Add the ``sketch`` of ``text``, however long, and ``too_short``, replacing any so named.

        Every row stays, whatever is null in it or however often it repeats, and no rows give no
        rows. Nothing is shuffled.
        """
        too_short = (get("sketch", 0) > self.threshold).eqNullSafe(True)
        sketched = documents.withColumn("sketch", self.of_text("text"))
        return sketched.withColumn("too_short", too_short)

    def beside_next(self, documents: DataFrame) -> DataFrame:
        """``doc_id``, ``text``, ``sketch`` and ``too_short``, with the next document's beside them.

        ``next_text`` and ``next_sketch`` come from the row that follows in descending order of id,
        where null ids come last and the first row follows the last. Rows that share an id are
        ordered by the hash of their text, so a repeated row follows itself, as does a lone one.
        Null texts become empty. Other columns are ignored; no rows give no rows.
        """
        texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        taken = {"next_text": "text", "next_sketch": "sketch"}
        return with_previous_row(
            texts, "doc_id", xxhash64("text"), self.with_sketch, taken
        )

    def merged(self, one: Column | str, other: Column | str) -> Column:
        """The sketch of the shingles that either of two texts has."""
        return self._retained(concat(one, other))

    def containment(self, part: Column | str, whole: Column | str) -> Column:
        """The estimated share of ``part``'s shingles in ``whole``; null if none is retained."""
        sample = self._below_threshold(part)
        return try_divide(size(array_intersect(sample, whole)), size(sample))

    def merge_groups(self, sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """The merged ``sketch`` of each group, or of all rows, as one row per group and ``hash``.

        Rows take the place of an array, since a group may hold any share of the corpus.
        """
        return sketches.select(*by, self._hash_rows()).distinct()

    def containment_in(self, sketches: DataFrame, merged: DataFrame) -> DataFrame:
        """``doc_id`` and ``containment`` of each document in one result of ``merge_groups``.

        Rows with one id count as one document. Containment is null if no hash is retained.
        """
        hashes = sketches.select("doc_id", self._hash_rows())
        known = merged.select("hash", lit(1.0).alias("found")).distinct()
        looked_up = salted_join(hashes, known, ["hash"], spread_by="doc_id", how="left")
        hits = looked_up.select("doc_id", coalesce("found", lit(0.0)).alias("found"))
        everyone = hits.unionByName(sketches.select("doc_id"), allowMissingColumns=True)
        return everyone.groupBy("doc_id").agg(avg("found").alias("containment"))

    def _hash_rows(self) -> Column:
        return explode(self._below_threshold("sketch")).alias("hash")

    def _below_threshold(self, hashes: Column | str) -> Column:
        return F.filter(hashes, lambda hash_: hash_ <= self.threshold)

    def _retained(self, hashes: Column) -> Column:
        def retain(known: Column) -> Column:
            limit = greatest(array_min(known), lit(self.threshold))
            return evaluate_once(
                limit, lambda top: F.filter(known, lambda hash_: hash_ <= top)
            )

        return sort_array(array_distinct(evaluate_once(hashes, retain)))


def estimate_jaccard_similarity(one: Column | str, other: Column | str) -> Column:
    """The estimated Jaccard similarity of two sketched texts. Two empty sketches give 1."""

    def ratio(shared: Column) -> Column:
        return coalesce(try_divide(shared, size(one) + size(other) - shared), lit(1.0))

    return evaluate_once(size(array_intersect(one, other)), ratio)


def sketch_to_hex(sketch: Column | str) -> Column:
    """A sketch as text: 16 lower-case hex digits for each hash."""
    digits = transform(sketch, lambda hash_: lpad(F.hex(hash_), 16, "0"))
    return lower(array_join(digits, ""))
