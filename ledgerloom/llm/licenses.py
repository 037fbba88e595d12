"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import broadcast_if_small, or_empty, text_digest
from ledgerloom.llm.license_templates import RIGHTS_RESERVED, LICENSE_TEMPLATES
from ledgerloom.session import create_local_dataframe
from ledgerloom.storage.scratch import materialize

UNRECOGNISED = "NOASSERTION"
MIN_COSINE = 0.6

_LICENSE_KEYWORD_PATTERN = (
    "(?i)licen[cs]e|rights reserved|permission (is|to)|redistribut|public domain"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(\A|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?\z"
)
# Paragraphs are separated by lines containing only whitespace or comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;-]*\n"
# Captures a word, or a version number without its trailing ".0".
_TERM_PATTERN = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0)?"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame of ``license`` and ``text``."""
    rows = [
        (license_id, text)
        for license_id, texts in LICENSE_TEMPLATES.items()
        for text in texts
    ]
    return create_local_dataframe(spark, rows, "license string, text string")


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``license_path`` per file.

    A notice is any line or paragraph of ``text`` that contains a licensing keyword, or the full
    text of a licence file. Each file gets the licence of the template most similar to one of its
    notices. Licence grants take precedence over "all rights reserved", and ties are broken by name.
    Files without a match inherit from the nearest enclosing directory with a licence file, even an
    ``UNRECOGNISED`` one. ``origin`` is ``license_file``, ``header`` or ``inherited``. If no licence
    is found, all four licence columns are null.

    Each input row produces one output row, including duplicates and rows with null ids. A null or
    empty text has no notices, and a null path has no ancestors. Templates without a name or text
    are ignored, as are other columns. Empty input gives empty output.
    """
    is_license_file = or_empty("path").rlike(_LICENSE_FILE_PATTERN)
    path_segments = array_remove(split("path", "/"), "")
    directory = F.slice(path_segments, 1, greatest(size(path_segments) - 1, lit(0)))
    scanned_files = materialize(
        files.select(
            monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            directory.alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_notices(or_empty("text"), is_license_file).alias("notices"),
        )
    )
    notices = scanned_files.select("file", explode("notices").alias("text"))
    notices = notices.withColumn("notice", text_digest("text"))
    notice_matches = _closest_templates(
        notices.select("notice", "text").distinct(), templates, min_cosine
    )
    file_matches = notices.join(materialize(notice_matches), "notice")
    file_matches = file_matches.groupBy("file").agg(F.min("match").alias("match"))
    classified_files = materialize(
        scanned_files.drop("notices").join(file_matches, "file", "left")
    )

    declares_license = col("match").isNotNull() | col("is_license_file")
    resolved_license = when(declares_license, _declaration()).otherwise(col("above"))
    origin = (
        when(col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(col("above").isNotNull(), "inherited")
    )
    return classified_files.join(
        materialize(_nearest_declarations(classified_files)), "directory", "left"
    ).select(
        "doc_id",
        "path",
        resolved_license["license"].alias("license"),
        resolved_license["cosine"].alias("cosine"),
        origin.alias("origin"),
        resolved_license["path"].alias("license_path"),
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    segments = concat(split(text, "\n"), split(text, _PARAGRAPH_BREAK_PATTERN))
    keyword_matches = when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        F.filter(segments, lambda segment: segment.rlike(_LICENSE_KEYWORD_PATTERN)),
    )
    full_text = array_compact(array(when(is_license_file, text)))
    return array_union(keyword_matches.otherwise(array()), full_text)


def _term_counts(texts: DataFrame, *key_cols: str) -> DataFrame:
    terms = explode(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 1)).alias(
        "term"
    )
    return texts.select(*key_cols, terms).groupBy(*key_cols, "term").count()


def _unit_vectors(term_counts: DataFrame, idf: Column, *key_cols: str) -> DataFrame:
    tf_idf = (1 + log("count")) * idf
    norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(*key_cols)))
    return term_counts.select(*key_cols, "term", (tf_idf / norm).alias("weight"))


def _closest_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each distinct notice's best ``match`` by TF-IDF cosine, joining only on shared terms."""
    templates = templates.select("license", "text").dropna().distinct()
    n_templates = templates.count()
    idf = log((1 + n_templates) / (1 + coalesce("spread", lit(0)))) + 1
    key_cols = ("license", "template")
    template_counts = materialize(
        _term_counts(templates.withColumn("template", xxhash64("text")), *key_cols)
    )
    doc_freqs = broadcast_if_small(
        template_counts.groupBy("term").agg(count("*").alias("spread"))
    )
    template_vectors = materialize(
        _unit_vectors(template_counts.join(doc_freqs, "term"), idf, *key_cols)
    )
    template_vectors = broadcast_if_small(
        template_vectors.withColumnRenamed("weight", "template_weight")
    )

    notice_counts = _term_counts(notices.repartition("notice"), "notice").join(
        doc_freqs, "term", "left"
    )
    match = struct(
        (col("license") == RIGHTS_RESERVED).alias("grants_nothing"),
        (-col("cosine")).alias("distance"),
        "license",
        "cosine",
    )
    return (
        _unit_vectors(notice_counts, idf, "notice")
        .join(template_vectors, "term")
        .groupBy("notice", *key_cols)
        .agg(F.round(F.sum(col("weight") * col("template_weight")), 9).alias("cosine"))
        .filter(col("cosine") >= min_cosine)
        .groupBy("notice")
        .agg(F.min(match).alias("match"))
    )


def _declaration() -> Column:
    license_id = coalesce("match.license", lit(UNRECOGNISED)).alias("license")
    return struct(license_id, col("match.cosine").alias("cosine"), "path")


def _nearest_declarations(classified_files: DataFrame) -> DataFrame:
    """Map each directory to the best licence file in it or its nearest ancestor, as ``above``."""
    sort_key = struct(col("match").isNull(), "match", "path")
    directory_licenses = (
        classified_files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by(_declaration(), sort_key).alias("above"))
    )
    depths = sequence(lit(0), size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    return (
        classified_files.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("above", size("ancestor")).alias("above"))
    )
