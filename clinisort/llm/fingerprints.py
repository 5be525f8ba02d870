"""Document fingerprints as a homomorphic multiset hash of paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a vector of 64 integers (lanes), and a fingerprint is the sum of these vectors modulo 2^32.
It depends on paragraph counts but not on their order, and can be updated incrementally by adding or subtracting a
paragraph's vector without reading the rest of the text. Summing document fingerprints gives the corpus fingerprint.

The hash values are 16-bit and zero-centred, so a fingerprint is also a random projection of the document's paragraph
counts: the cosine similarity of two fingerprints estimates how much the documents overlap. This detects accidental
changes and edits; it is not designed to resist collision attacks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinisort.llm.documents import pack_rows, unpack_rows

LANES = 64
_MODULUS = 2**32
_LANE_DIGITS = 8
# Hex digits of a paragraph digest used per lane, and the number of lanes that one SHA-512 digest fills.
_VALUE_DIGITS = 4
_LANES_PER_DIGEST = 128 // _VALUE_DIGITS


def split_paragraphs(text: Column) -> Column:
    """Split text on line breaks and drop empty paragraphs. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\r\n]"), "")


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of the full text as an array of longs. Null or empty text yields all zeros."""
    return insert_paragraphs(
        F.array_repeat(F.lit(0).cast("long"), LANES), split_paragraphs(text)
    )


def insert_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Add an array of paragraphs to a fingerprint, regardless of their position in the text."""
    return _accumulate(lanes, paragraphs, 1)


def delete_paragraphs(lanes: Column, paragraphs: Column) -> Column:
    """Remove one occurrence of each given paragraph from a fingerprint."""
    return _accumulate(lanes, paragraphs, -1)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clamped to [0, 1].

    Equal fingerprints score exactly 1, and the standard error is at most 1/8. A text with no paragraphs scores 0
    against any text that has paragraphs.
    """

    def dot_product(a: Column, b: Column) -> Column:
        terms = F.zip_with(a, b, lambda x, y: _to_signed(x) * _to_signed(y))
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    cosine = F.try_divide(
        dot_product(left, right),
        F.sqrt(dot_product(left, left) * dot_product(right, right)),
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as 512 lowercase hex digits."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _LANE_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column) -> Column:
    """Decode a hex fingerprint into lanes that can be updated or compared."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(LANES - 1)),
        lambda lane_idx: _parse_hex_slice(hex_string, lane_idx, _LANE_DIGITS),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add a hex ``fingerprint`` of the full ``text`` to every row, including duplicates. Null text counts as empty."""
    return documents.withColumn("fingerprint", to_hex(fingerprint(F.col("text"))))


def compare_versions(documents: DataFrame, **versions: str) -> DataFrame:
    """Add ``fingerprint`` as in ``fingerprint_documents`` and compare it with other versions of the text.

    Each keyword maps a version NAME to its text column, and adds ``NAME_fingerprint`` and the similarity ``near_NAME``.
    """
    version_fingerprints = F.struct(
        *(fingerprint(F.col(column)).alias(name) for name, column in versions.items())
    )
    packed_df = pack_rows(
        documents,
        fingerprint(F.col("text")).alias("own"),
        version_fingerprints.alias("others"),
    )
    return unpack_rows(
        packed_df,
        fingerprint=to_hex(F.col("own")),
        **{f"{name}_fingerprint": to_hex(F.col("others")[name]) for name in versions},
        **{
            f"near_{name}": fingerprint_similarity(F.col("own"), F.col("others")[name])
            for name in versions
        },
    )


def fingerprint_groups(documents: DataFrame, key: str) -> DataFrame:
    """Compute one hex ``fingerprint`` over all paragraphs in each ``key`` group, including the null group.

    The result is unaffected by reordering, splitting or merging a group's documents. Sums are partially aggregated
    before the shuffle.
    """
    lanes_df = documents.select(
        F.struct(key).alias("row"), fingerprint(F.col("text")).alias("lanes")
    )
    lane_sums = [
        F.sum(F.col("lanes")[lane_idx].cast("decimal(18,0)")) % _MODULUS
        for lane_idx in range(LANES)
    ]
    totals_df = lanes_df.groupBy("row").agg(
        F.array(*lane_sums).cast("array<long>").alias("lanes")
    )
    return unpack_rows(totals_df, fingerprint=to_hex(F.col("lanes")))


def _accumulate(lanes: Column, paragraphs: Column, sign: int) -> Column:
    def hash_paragraph(paragraph: Column) -> Column:
        salts = range(LANES // _LANES_PER_DIGEST)
        return F.concat(
            *(F.sha2(F.concat(F.lit(f"{salt}:"), paragraph), 512) for salt in salts)
        )

    def apply_digest(acc: Column, digest: Column) -> Column:
        def update_lane(total: Column, lane_idx: Column) -> Column:
            value = (
                _parse_hex_slice(digest, lane_idx, _VALUE_DIGITS)
                - 16**_VALUE_DIGITS // 2
            )
            return (total + value if sign > 0 else total - value).bitwiseAND(
                _MODULUS - 1
            )

        return F.transform(acc, update_lane)

    return F.aggregate(
        F.transform(F.array_compact(F.coalesce(paragraphs, F.array())), hash_paragraph),
        lanes,
        apply_digest,
    )


def _parse_hex_slice(hex_string: Column, index: Column, width: int) -> Column:
    return F.conv(F.substring(hex_string, index * width + 1, width), 16, 10).cast(
        "long"
    )


def _to_signed(lane: Column) -> Column:
    return (lane.bitwiseXOR(_MODULUS // 2) - _MODULUS // 2).cast("double")
