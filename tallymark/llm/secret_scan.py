"""Secret scanning with native Spark expressions, using ownership to identify copied examples.

Regex rules find candidates, and the scan emits only their hashes, never the raw values. A value
that appears under many owners is treated as an example copied from documentation. One that looks
random and is not widely shared is probably a live credential.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from tallymark.llm.documents import KEY_BYTES, row_key
from tallymark.llm.expressions import let, matches, scan_left
from tallymark.operators.skew import lookup_join
from tallymark.sources.scratch import snapshot


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that captures candidates of at least ``min_length`` characters in ``group``.

    A match of ``pattern`` ends ``tail`` characters after that group. Matches are leftmost and
    non-overlapping; a match that is too short still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tail: int = 0


# Reported regardless of ownership: password and key assignments, access key ids, long hex strings.
BASE_RULES = (
    DetectionRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    DetectionRule("access", "AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", "[0-9a-f]{24,}"),
)
# The password of a connection string such as scheme://user:password@host.
_URL = DetectionRule(
    "url", r"://[\w.~%+-]*:([\w.~%+=!$&*-]+)@", group=1, min_length=6, tail=1
)
# Any long token mixing digits, lowercase and uppercase. Reported only if its verdict is "owned".
_OPAQUE = DetectionRule(
    "opaque",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]+",
)
OWNED = "owned"
COPIED = "copied"
PLACEHOLDER = "placeholder"
MASK = "<SECRET>"

_PLACEHOLDER_WORDS = "(?i)example|sample|dummy|changeme|placeholder|your|xxxx|12345678"
_MIN_DISTINCT_CHARACTERS = 6
_DIGEST_BYTES = _SPAN_BYTES = 32
_CHUNK_CHARACTERS = 1024


def find_secrets(
    docs: DataFrame, min_owners: int = 3, min_repositories: int = 10
) -> DataFrame:
    """Return one row per secret in the ``text`` of documents with ``owner`` and ``repository``.

    The output has ``doc_id``, ``kind``, the value's ``start`` and ``end`` as zero-based code point
    offsets, its SHA-256 ``digest``, its corpus-wide ``n_owners`` and ``n_repositories``, and a
    ``verdict``:

    - ``copied``: at least ``min_owners`` owners, or multiple owners and at least
      ``min_repositories`` repositories.
    - ``owned``: not copied, and looks like a live credential.
    - ``placeholder``: not copied, but too simple to be live or contains a placeholder word.

    Null and empty texts have no findings. A null owner or repository counts as one distinct value.
    Duplicate rows produce duplicate findings, but do not increase the owner or repository counts.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _classify_matches(_scan_documents(docs), min_owners, min_repositories).drop(
        "row", "key", "match_start"
    )


def report_secrets(
    docs: DataFrame, min_owners: int = 3, min_repositories: int = 10
) -> DataFrame:
    """Return each row's ``doc_id`` and a possibly empty ``findings`` array, sorted by ``start``.

    See :func:`find_secrets` for the verdicts. ``match_start`` is the offset of the full match,
    which for an assignment begins at its keyword.
    """
    scanned = _scan_documents(docs)
    finding = struct(
        "start", "end", "kind", "verdict", "n_owners", "n_repositories", "match_start"
    )
    findings_per_row = (
        _classify_matches(scanned, min_owners, min_repositories)
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    joined = scanned.select("row", "key.doc_id").join(findings_per_row, "row", "left")
    return joined.select("doc_id", coalesce("findings", array()).alias("findings"))


def redact(
    docs: DataFrame,
    owner: Column | str = "owner",
    repository: Column | str = "repository",
    mask: str = MASK,
    min_owners: int = 3,
    min_repositories: int = 10,
) -> DataFrame:
    """Replace each secret found by :func:`find_secrets` with ``mask``, keeping all rows and columns.

    Every verdict is masked, since a widely copied credential may still be live. Overlapping or
    adjacent spans are merged into one mask. Each row is redacted based on its own text. Rows
    without findings, including those with null or empty text, are unchanged.
    """
    ownership_cols = (
        F.col(col) if isinstance(col, str) else col for col in (owner, repository)
    )
    scan_input = docs.select("doc_id", "text", *ownership_cols).toDF(
        "doc_id", "text", "owner", "repository"
    )
    spans = snapshot(
        _classify_matches(_scan_documents(scan_input), min_owners, min_repositories)
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans")),
        size=zeroifnull(F.sum(KEY_BYTES + _SPAN_BYTES * size("spans"))),
    )
    keyed = docs.select(row_key(), struct("*").alias("row"))
    joined = lookup_join(
        keyed, spans.df, "key", spans.count, "left", spans.metrics["size"]
    )
    text = F.col("row.text")
    masked = when(isnull("spans"), text).otherwise(
        _mask_spans(text, F.col("spans"), mask)
    )
    return joined.select(F.col("row").withField("text", masked).alias("row")).select(
        "row.*"
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the sorted ``spans`` of ``text`` with ``mask``, merging overlapping or adjacent ones.

    Spark locates a character by scanning from the start of the string, so the text between spans
    is extracted from short chunks.
    """

    def rebuild_text(chunks: Column) -> Column:
        def gap_with_mask(span: Column, prev_end: Column) -> Column:
            first_chunk = floor(prev_end / _CHUNK_CHARACTERS)
            offset = prev_end % _CHUNK_CHARACTERS
            length = (
                coalesce(span["start"], size(chunks) * _CHUNK_CHARACTERS) - prev_end
            )
            n_chunks = greatest(ceil((offset + length) / _CHUNK_CHARACTERS), lit(0))
            chunk_text = array_join(
                F.slice(chunks, (first_chunk + 1).cast("int"), n_chunks.cast("int")), ""
            )
            needs_mask = span.isNotNull() & ((length > 0) | (prev_end == 0))
            return concat_ws(
                "", substr(chunk_text, offset + 1, length), when(needs_mask, mask)
            )

        start = lit(0).cast("long")
        prev_ends = scan_left(
            spans, start, lambda max_end, span: greatest(max_end, span["end"])
        )
        return array_join(zip_with(spans, prev_ends, gap_with_mask), "")

    return let(matches(text, f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), rebuild_text)


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Scan the texts in a single pass, returning a unique ``row`` id and ``matches`` per row."""
    text = coalesce(F.col("text"), lit(""))
    all_matches = concat(
        *(_extract_matches(text, rule) for rule in (*BASE_RULES, _URL, _OPAQUE))
    )
    rows = docs.select(row_key(), "owner", "repository", all_matches.alias("matches"))
    return snapshot(rows.withColumn("row", monotonically_increasing_id())).df


def _extract_matches(text: Column, rule: DetectionRule) -> Column:
    """Return an array with one struct per match of ``rule``.

    Spark does not return match offsets, so ``advance`` stores the distance between match ends.
    """

    def build_match_struct(match: Column, gap: Column) -> Column:
        return let(
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match,
            lambda value: struct(
                lit(rule.kind).alias("kind"),
                (F.length(gap) + F.length(match)).alias("advance"),
                F.length(value).alias("length"),
                (F.length(match) - F.length(value) - rule.tail).alias("lead"),
                lit(rule.tail).alias("tail"),
                when(F.length(value) >= rule.min_length, unhex(sha2(value, 256))).alias(
                    "digest"
                ),
                _is_plausible_secret(value).alias("looks_live"),
            ),
        )

    def zip_with_gaps(rule_matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(rule_matches))
        return zip_with(
            rule_matches,
            when(size(rule_matches) > 0, gaps).otherwise(rule_matches),
            build_match_struct,
        )

    return let(matches(text, rule.pattern), zip_with_gaps)


def _is_plausible_secret(value: Column) -> Column:
    is_varied = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    has_secret_format = value.startswith("AKIA") | (
        value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    )
    return is_varied & has_secret_format & ~value.rlike(_PLACEHOLDER_WORDS)


def _classify_matches(
    scanned: DataFrame, min_owners: int, min_repositories: int
) -> DataFrame:
    exploded = scanned.select("*", posexplode("matches").alias("number", "match"))
    exploded = exploded.select("row", "key", "owner", "repository", "number", "match.*")
    is_candidate = F.col("digest").isNotNull()
    # Each step aggregates map-side before its shuffle, so even a value in every document is cheap.
    digest_counts = snapshot(
        exploded.filter(is_candidate)
        .select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )

    match_end = F.sum("advance").over(
        Window.partitionBy("row", "kind").orderBy("number")
    )
    candidates = exploded.withColumn("end", match_end - F.col("tail")).filter(
        is_candidate
    )
    lookup_bytes = digest_counts.count * _DIGEST_BYTES
    with_counts = lookup_join(
        candidates,
        digest_counts.df,
        "digest",
        digest_counts.count,
        "inner",
        lookup_bytes,
        exploded,
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_copied = (n_owners >= min_owners) | (
        (n_owners > 1) & (n_repositories >= min_repositories)
    )
    verdict = (
        when(is_copied, COPIED).when(F.col("looks_live"), OWNED).otherwise(PLACEHOLDER)
    )
    return with_counts.filter(
        (F.col("kind") != _OPAQUE.kind) | (verdict == OWNED)
    ).select(
        "row",
        "key",
        "key.doc_id",
        "kind",
        (F.col("end") - F.col("length") - F.col("lead")).alias("match_start"),
        (F.col("end") - F.col("length")).alias("start"),
        "end",
        lower(F.hex("digest")).alias("digest"),
        "n_owners",
        "n_repositories",
        verdict.alias("verdict"),
    )
