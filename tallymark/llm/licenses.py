"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Template matching runs map-side. Only paths and licences are shuffled, to join each folder to its
ancestors that contain a licence file.
"""

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallymark.llm.arrays import Batches, broadcast_model, rebatch_by_size
from tallymark.llm.documents import doc_id, sanitized_text
from tallymark.llm.license_matching import LICENSE_HINT, TemplateIndex
from tallymark.llm.license_templates import TEMPLATES, UNRECOGNISED
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot

MIN_SIMILARITY = 0.7

# Matches LICENSE, LICENSE-MIT, licence.md or COPYING.LESSER, but not source files like license.py.
_LICENSE_FILE = (
    r"(?:^|/)(?i:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|[A-Z][^/]*))?$"
)
_EVIDENCE_COLUMNS = ("license", "similarity", "other_licenses", "path")
_NOTICE_SCHEMA = "license string, similarity double, other_licenses array<string>"


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the ``license`` for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``license_file`` if the file is named like a licence file, ``header`` if a notice
    appears anywhere in its text, or ``inherited`` if the licence comes from the nearest enclosing
    folder with a licence file. ``stated_in`` is the path of the file that declares the licence,
    ``similarity`` is the cosine similarity of the match, and ``other_licenses`` lists any
    additional licences. All five columns are null if no licence applies. A licence file that
    matches no template is reported as ``NOASSERTION``. A licence without a template or an SPDX tag
    may be misclassified as a similar one.

    The first notice in a text is its primary licence, since notices for bundled works come later.
    Files inherit every licence from all of a folder's licence files: the best match becomes
    ``license`` (ties are broken by licence, then path, ascending) and the rest ``other_licenses``.
    The path separator is ``/``. A null or empty text has no notice, and a null path has no folder.
    Duplicate rows are preserved, long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, not {min_similarity}"
        )
    path = col("path")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE), lit(False))
    folder_parts = array_remove(split(regexp_extract(path, "(?s)^(.*)/", 1), "/"), "")
    detected_df = snapshot(
        _detect_notices(files, TemplateIndex(templates), min_similarity).withColumns(
            {
                "license": coalesce("license", when(is_license_file, UNRECOGNISED)),
                "is_license_file": is_license_file,
                "folder": array_join(folder_parts, "/"),
            }
        )
    ).df

    size_bytes = F.sum(octet_length(to_json(struct("folder", "above"))))
    inherited = snapshot(
        _resolve_inherited_licenses(detected_df), size=zeroifnull(size_bytes)
    )
    joined_df = lookup_join(
        detected_df,
        inherited.df,
        "folder",
        inherited.count,
        "left",
        inherited.metrics["size"],
    )
    has_own_license = col("license").isNotNull()
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(col("above").isNotNull(), "inherited")
    )
    evidence = when(has_own_license, struct(*_EVIDENCE_COLUMNS)).otherwise(col("above"))
    return joined_df.select(
        "doc_id",
        "path",
        evidence["license"].alias("license"),
        origin.alias("origin"),
        evidence["path"].alias("stated_in"),
        evidence["similarity"].alias("similarity"),
        evidence["other_licenses"].alias("other_licenses"),
    )


def _detect_notices(
    files: DataFrame, index: TemplateIndex, min_similarity: float
) -> DataFrame:
    """Detect each file's own ``license`` and ``similarity`` (or nulls) and ``other_licenses``."""
    broadcast_index = broadcast_model(files.sparkSession, index)

    def match_text(text: str | None) -> tuple[str | None, float | None, list[str]]:
        if not (
            notices := text and broadcast_index.value.notices(text, min_similarity)
        ):
            return None, None, []
        primary, *others = dict.fromkeys(notice.license for notice in notices)
        return primary, notices[0].similarity, others

    def match_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            licenses, similarities, others = zip(
                *map(cache(match_text), batch["text"].to_pylist())
            )
            yield (
                batch.drop_columns("text")
                .append_column("license", pa.array(licenses, pa.string()))
                .append_column("similarity", pa.array(similarities, pa.float64()))
                .append_column(
                    "other_licenses", pa.array(others, pa.list_(pa.string()))
                )
            )

    texts_df = files.select(doc_id(), "path", sanitized_text())
    masked_df = texts_df.withColumn(
        "text", when(col("text").rlike(LICENSE_HINT.pattern), col("text"))
    )
    return masked_df.mapInArrow(
        match_batches, f"doc_id long, path string, {_NOTICE_SCHEMA}"
    )


def _resolve_inherited_licenses(detected_df: DataFrame) -> DataFrame:
    """Map each ``folder`` to its own or its nearest ancestor's licence evidence, as ``above``."""
    declared = snapshot(
        _aggregate_folder_licenses(detected_df.filter("is_license_file")),
        size=zeroifnull(F.sum(octet_length(to_json(struct("ancestor", "above"))))),
    )
    folder = col("folder")
    depth = when(folder == "", 0).otherwise(size(split(folder, "/")))
    ancestors_df = (
        detected_df.filter(folder.isNotNull() & col("license").isNull())
        .select("folder")
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), depth)))
        .withColumn("ancestor", expr("substring_index(folder, '/', depth)"))
    )
    size_bytes = declared.metrics["size"]
    matched_df = lookup_join(
        ancestors_df, declared.df, "ancestor", declared.count, "inner", size_bytes
    )
    return matched_df.groupBy("folder").agg(max_by("above", "depth").alias("above"))


def _aggregate_folder_licenses(license_files: DataFrame) -> DataFrame:
    """Return each ``ancestor`` folder's best licence file match, plus all its other licences."""
    exploded = posexplode(array_prepend("other_licenses", col("license"))).alias(
        "place", "name"
    )
    neg_similarity = (-zeroifnull("similarity")).alias("lack")
    candidate = struct(neg_similarity, "license", "path", "place", "name", "similarity")
    # Deduplicate by folder and licence first, so the collected list does not grow with file count.
    folders_df = (
        license_files.select("*", exploded)
        .groupBy("folder", "name")
        .agg(F.min(candidate).alias("claim"))
        .groupBy(col("folder").alias("ancestor"))
        .agg(sort_array(collect_list("claim")).alias("claims"))
    )
    best = col("claims")[0]
    others = F.slice("claims.name", 2, size("claims"))
    fields = {name: best[name] for name in _EVIDENCE_COLUMNS} | {
        "other_licenses": others
    }
    evidence = (field.alias(name) for name, field in fields.items())
    return folders_df.select("ancestor", struct(*evidence).alias("above"))
