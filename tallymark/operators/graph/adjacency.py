"""Parse and format the follow graph's adjacency list lines, ``owner: id, id, ...``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    explode,
    forall,
    instr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    substr,
    substring_index,
    when,
)

from tallymark.functions.parsing import int64
from tallymark.functions.text import WHITE_SPACE, is_blank
from tallymark.operators.layout import prevent_pushdown

_TOKEN = f"[^,{WHITE_SPACE}]++"
_COMMA_SEPARATED_TOKEN = f"[^,{WHITE_SPACE}][^,]*+"
_ID_CHARACTERS_PATTERN = rf"\A[0123456789+\-, {WHITE_SPACE}]*+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``user_id``, ``out_degree`` and ``follows`` to each non-blank ``raw_line``.

    The status is ``no_colon``, ``bad_owner``, ``bad_target`` or ``ok``. Only ``ok`` lines have
    ``follows``: the target ids in input order, including duplicates and self-follows.
    """
    return _parse_records(lines.filter(~is_blank(col("raw_line"))))


def parse_every_line(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_lines`, but keep blank lines with the status ``blank``."""
    status = when(is_blank(col("raw_line")), "blank").otherwise(col("status"))
    return _parse_records(lines).withColumn("status", status)


def count_follows(lines: DataFrame, commas_only: bool = False) -> DataFrame:
    """Like :func:`parse_lines`, but only count the tokens, so ``bad_target`` is never reported.

    With ``commas_only``, whitespace is not treated as a delimiter.
    """
    token_pattern = _COMMA_SEPARATED_TOKEN if commas_only else _TOKEN
    return prevent_pushdown(
        _add_owner_id(lines.filter(~is_blank(col("raw_line")))).select(
            *lines.columns,
            _owner_error().otherwise("ok").alias("status"),
            "user_id",
            _count_if_valid_owner(
                regexp_count(_targets_text(), lit(token_pattern))
            ).alias("out_degree"),
        )
    )


def is_valid() -> Column:
    """Return a predicate that is true for successfully parsed lines."""
    return col("status") == "ok"


def edges(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode valid records into ``src``, ``dst`` edges, including duplicates and self-follows."""
    return records.filter(is_valid()).select(
        *extra_cols, col("user_id").alias("src"), explode("follows").alias("dst")
    )


def get_edges_with_self_loops(records: DataFrame) -> DataFrame:
    """Return :func:`edges` with ``listed`` true, plus a self-loop per line with ``listed`` false.

    Every user then appears as a ``dst``, so grouping by it covers all users in the graph.
    """
    ids = posexplode(array_prepend("follows", col("user_id"))).alias("position", "dst")
    return (
        records.filter(is_valid())
        .select(col("user_id").alias("src"), ids)
        .select("src", "dst", (col("position") > 0).alias("listed"))
    )


def format_line(owner_col: str, ids_col: str) -> Column:
    """Format an owner and its target ids as a line that :func:`parse_lines` can read."""
    joined_ids = array_join(col(ids_col).cast("array<string>"), ", ")
    return rtrim(concat_ws(": ", col(owner_col).cast("string"), joined_ids))


def _parse_records(lines: DataFrame) -> DataFrame:
    ids = when(
        _targets_text().rlike(_ID_CHARACTERS_PATTERN),
        col("tokens").try_cast("array<long>"),
    )
    all_ids_valid = coalesce(forall("ids", isnotnull), lit(False))
    parsed = (
        _add_owner_id(lines)
        .withColumn("tokens", regexp_extract_all(_targets_text(), lit(_TOKEN), 0))
        .withColumn("ids", ids)
        .withColumn(
            "status", _owner_error().when(all_ids_valid, "ok").otherwise("bad_target")
        )
    )
    return prevent_pushdown(
        parsed.select(
            *lines.columns,
            "status",
            "user_id",
            _count_if_valid_owner(size("tokens")).alias("out_degree"),
            when(is_valid(), col("ids")).alias("follows"),
        )
    )


def _add_owner_id(lines: DataFrame) -> DataFrame:
    line = col("raw_line")
    owner = when(line.contains(":"), substring_index(line, ":", 1))
    return lines.withColumn("user_id", int64(owner))


def _targets_text() -> Column:
    return substr("raw_line", instr("raw_line", ":") + 1)


def _owner_error() -> Column:
    no_colon = ~col("raw_line").contains(":")
    return when(no_colon, "no_colon").when(isnull("user_id"), "bad_owner")


def _count_if_valid_owner(count: Column) -> Column:
    return when(isnotnull("user_id"), count.cast("long"))
