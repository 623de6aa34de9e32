"""Normalization, fuzzy matching and file name generation for free-text site and supplier names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FILE_STEM_LENGTH = 40


def normalize_nfc(name: Column) -> Column:
    """Normalize ``name`` to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""

    @F.arrow_udf("string")
    def compose_accents(names: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in names.to_pylist()],
            names.type,
        )

    return compose_accents(name)


def plain_form(name: Column) -> Column:
    """Normalize ``name`` to NFC, lowercase it and trim surrounding spaces."""
    return F.trim(F.lower(normalize_nfc(name)))


def one_edit_patterns(name: Column) -> Column:
    """Hash each variant of ``name`` with one wildcard replacing, preceding or following a character.

    Two names share a pattern if and only if their Levenshtein distance is at most 1, which turns
    a fuzzy match into an equi-join.
    """

    def hash_pattern(index: Column) -> Column:
        prefix_length = F.floor(index / 2)
        suffix_start = F.ceil(index / 2) + 1
        literal_chars = F.concat(
            F.left(name, prefix_length), F.substr(name, suffix_start)
        )
        return F.unhex(F.sha2(F.concat_ws(":", prefix_length, literal_chars), 256))

    return F.transform(F.sequence(F.lit(0), F.length(name) * 2), hash_pattern)


def file_stem(name: Column) -> Column:
    """Build a short, portable file stem. A hash suffix avoids collisions, even on case-insensitive file systems."""
    slug = F.left(
        F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), F.lit(MAX_FILE_STEM_LENGTH)
    )
    slug = F.nullif(F.btrim(slug, F.lit("-")), F.lit(""))
    return F.concat_ws("-", slug, F.substring(F.sha2(name, 256), 1, 24))
