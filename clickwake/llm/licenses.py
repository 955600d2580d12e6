"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

The canonical form is modelled on the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, list numbering, titles, copyright lines, spelling variants and the copyright holder's name
in a disclaimer. Any other change, such as an added "not", produces a different digest, so a text that is
only similar to a licence never matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwake.llm.expressions import let, sanitize_text
from clickwake.llm.known_licenses import load_known_licenses
from clickwake.scratch import materialize_with_metric

# Maps equivalent spellings to their canonical form. Words are later concatenated without spaces,
# so "a" maps to "an" to keep "a GPL" distinct from "AGPL".
_SPELLING_VARIANTS = {
    "&": "and",
    "a": "an",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}(©]*+"
# A leading "copyright" alone is not enough to strip a line, since it may continue a wrapped sentence.
_COPYRIGHT_PATTERN = r"(?:copyright\s*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\s*+\d{4}).*"
_TITLE_PATTERN = (
    r"(?:the )?(?:mit|isc|0bsd|bsd(?: (?:\d|zero)-clause)?) licen[sc]e(?: \(\w+\))?\W*$"
)
_NUMBERING_PATTERN = r"\(?(?:\d{1,2}|[a-u]|[ivx]{2,4})[.)]\s"
_IGNORED_PATTERN = f"{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_TITLE_PATTERN}|{_NUMBERING_PATTERN})"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"
# A short first line cannot continue a sentence, so there a leading "copyright" is enough.
_LEADING_COPYRIGHT_PATTERN = r"(?m)\A[^\p{L}\p{N}]*+copyright .{1,100}$"

# The canonical text before and after each mention of the copyright holder in the BSD, MIT and ISC licences.
_DISCLAIMER_MARKER = "beliableforany"
_HOLDER_DELIMITERS = (
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asisandanyexpress"),
    ("innoeventshall", _DISCLAIMER_MARKER),
)
_MAX_HOLDER_LENGTH = 80

_SCOPES = ("text", "paragraph", "line")
_MOST_DIGESTS_BROADCAST = 500_000


def scan_licenses(
    documents: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``known_licenses``.

    Each row of ``known_licenses`` has a ``license`` and either its ``text`` or that text's
    ``canonical_sha256``. It defaults to :func:`load_known_licenses`. If a text is listed under several
    names, the first in sort order is used.

    Returns ``doc_id``; ``canonical_sha256`` of the full text; the ``license`` matched at the widest
    ``scope`` (text, paragraph or line), with ties broken by name, or null; all matched ``licenses``; and
    ``copies``, the number of rows with this id and text, which are reported as one row. Null, empty and
    copyright-only texts never match. Only digests and matches are shuffled.
    """
    digest_lookup = _build_digest_lookup(
        load_known_licenses(documents.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    texts = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    scoped_digests = texts.select(
        "doc_id", "version", F.inline(_digests_by_scope("text"))
    )
    matched = scoped_digests.join(digest_lookup, "digest", "left").filter(
        "scope = 0 OR license IS NOT NULL"
    )
    best_match = F.min(F.when(F.isnotnull("license"), F.struct("scope", "license")))
    return (
        matched.groupBy("doc_id", "version")
        .agg(
            F.max(F.when(F.col("scope") == 0, F.col("digest"))).alias(
                "canonical_sha256"
            ),
            best_match.license.alias("license"),
            F.get(F.lit(list(_SCOPES)), best_match.scope).alias("scope"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count_if(F.col("scope") == 0).alias("copies"),
        )
        .drop("version")
    )


def canonicalize_text(text: Column | str) -> Column:
    """Return the canonical form of the full text."""
    return _join_lines(_canonicalize_lines(sanitize_text(text)))


def _build_digest_lookup(known_licenses: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in ("text", "canonical_sha256")
        if name not in known_licenses.columns
    }
    digest = F.coalesce("canonical_sha256", F.sha2(canonicalize_text("text"), 256))
    license_digests = (
        known_licenses.withColumns(missing_columns)
        .filter("license IS NOT NULL")
        .select("license", digest.alias("digest"))
    )
    digests = license_digests.groupBy("digest").agg(F.min("license").alias("license"))
    digests, digest_count = materialize_with_metric(digests, F.count("*"))
    digests = digests.filter(F.col("digest") != F.sha2(F.lit(""), 256))
    return (
        F.broadcast(digests)
        if digest_count <= _MOST_DIGESTS_BROADCAST
        else digests.hint("shuffle_hash")
    )


def _digests_by_scope(text: Column | str) -> Column:
    """Return ``scope`` and ``digest`` structs for the full text, its paragraphs and its lines, tokenizing only once."""

    def hash_segments(scope: int, segments: Column) -> Column:
        return F.transform(
            segments,
            lambda segment: F.struct(
                F.lit(scope).alias("scope"), F.sha2(segment, 256).alias("digest")
            ),
        )

    def hash_all_scopes(lines: Column) -> Column:
        paragraphs = F.transform(
            F.split(F.array_join(lines, " "), "  +"),
            lambda paragraph: _join_lines(F.split(paragraph, " ")),
        )
        segments_by_scope = (
            F.array(_join_lines(lines)),
            paragraphs,
            F.array_distinct(lines),
        )
        return F.concat(
            *(
                hash_segments(scope, segments)
                for scope, segments in enumerate(segments_by_scope)
            )
        )

    return let(_canonicalize_lines(text), hash_all_scopes)


def _canonicalize_lines(text: Column | str) -> Column:
    """Normalize and concatenate each line's words, so that hyphens and line breaks do not affect matching."""
    spelling_map = F.create_map(
        *(F.lit(word) for pair in _SPELLING_VARIANTS.items() for word in pair)
    )

    def canonicalize_line(line: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(line, _IGNORED_PATTERN, ""), F.lit(r"[\p{L}\p{N}]+|&"), 0
        )
        normalized_words = F.transform(
            words,
            lambda word: F.when(
                word.isin(*_SPELLING_VARIANTS), spelling_map[word]
            ).otherwise(word),
        )
        return F.array_join(normalized_words, "")

    body = F.regexp_replace(F.lower(text), _LEADING_COPYRIGHT_PATTERN, "")
    return F.transform(F.split(body, r"[\n\r](?:(?<=\r)\n)?"), canonicalize_line)


def _join_lines(lines: Column) -> Column:
    """Concatenate canonical lines and strip the copyright holder.

    An "All rights reserved" line is dropped as part of the copyright notice, unless it is the only content.
    """

    def concatenate(line_array: Column) -> Column:
        body = F.array_join(F.array_remove(line_array, _RIGHTS_RESERVED_TEXT), "")
        return let(
            body,
            lambda text: F.when(text != "", _strip_copyright_holder(text)).otherwise(
                F.array_max(line_array)
            ),
        )

    return let(lines, concatenate)


def _strip_copyright_holder(canonical_text: Column) -> Column:
    """Remove the copyright holder's name from texts that contain a liability disclaimer.

    Few texts have one, and checking for the marker is much cheaper than running the regex replacements.
    """
    stripped = canonical_text
    for prefix, suffix in _HOLDER_DELIMITERS:
        stripped = F.regexp_replace(
            stripped, f"{prefix}.{{1,{_MAX_HOLDER_LENGTH}}}?{suffix}", prefix + suffix
        )
    return F.when(canonical_text.contains(_DISCLAIMER_MARKER), stripped).otherwise(
        canonical_text
    )
