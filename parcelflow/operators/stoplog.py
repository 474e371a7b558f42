"""Ingest of brace-delimited stop logs.

A stop-log line holds several stops, ``{{k=v}{k=v}}{{k=v}...}}``. The ingest
is one projection over the raw lines, built only from Spark expressions:

1. strip white space at both ends; an empty line is rejected as ``blank`` and
   a line that does not start with ``{{`` and end with ``}}`` as ``malformed``;
2. drop two characters at each end and split on ``}}{{`` into stops;
3. split a stop on ``}{`` into ``name=value`` tokens. A token without ``=``
   ends the stop, a token splits at its first ``=``, and when a name repeats
   the later value wins;
4. look up the known attribute names and type them strictly.

Each stop's kept tokens are built inside the array of stops, before the
explode. Filters on the typed columns therefore stay above the generator and
never copy the parse expression into the scan. A typed column reads the last
token starting with ``name=``; the full name-to-text map is built only by
the jobs that return it.

The upload process may deliver a line twice under the same ``line_id`` (as an
identical row). Jobs project the few columns they need first and then drop
copies with a hash ``distinct`` over ``(line_id, stop_pos, columns...)``:
that shuffle carries typed values only, not the raw text, it is keyed on a
near-unique id, so a hot route cannot skew it, and its map-side partial
aggregation collapses even a line delivered very many times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.text import strip_ws
from parcelflow.functions.values import (
    non_empty,
    parse_date,
    parse_decimal,
    parse_integer,
)

REASON_BLANK = "blank"
REASON_MALFORMED = "malformed"


@dataclass(frozen=True)
class StopField:
    column: str
    attribute: str
    kind: str  # 'bigint', 'int', 'date', 'text' or 'decimal'


# Raw attribute names of the stop log and the typed column each one feeds.
STOP_FIELDS: tuple[StopField, ...] = (
    StopField("route", "marsrutas", "bigint"),
    StopField("stop_date", "sustojimo data", "date"),
    StopField("zone_id", "geografine zona", "text"),
    StopField("weekday", "sustojimo savaites diena", "int"),
    StopField("parcels", "siuntu skaicius", "bigint"),
    StopField("customers", "sustojimo klientu skaicius", "bigint"),
    StopField("vehicle_type", "Masinos tipas", "text"),
    StopField("weight", "svoris", "decimal"),
)
# Who a stop delivered for; only billing reads these.
CUSTOMER_FIELDS = (StopField("company", "Firma", "text"), StopField("kind", "tipas", "text"))
FIELD_BY_COLUMN = {f.column: f for f in STOP_FIELDS + CUSTOMER_FIELDS}
STOP_COLUMNS = tuple(f.column for f in STOP_FIELDS)
# A stop feeds the cost jobs only when all of these are present.
COMPLETE_COLUMNS = ("route", "stop_date", "vehicle_type", "weight")


def line_reason(value: Column | str) -> Column:
    """'blank', 'malformed' or null (accepted) for a raw line."""
    s = strip_ws(value)
    return (
        F.when(s == "", F.lit(REASON_BLANK))
        .when(~(s.startswith("{{") & s.endswith("}}")), F.lit(REASON_MALFORMED))
    )


def _kept_tokens(tokens: Column) -> Column:
    """The tokens before the first one without '='."""
    cut = F.array_position(F.transform(tokens, lambda t: F.instr(t, "=") == 0), True)
    return F.when(cut == 0, tokens).otherwise(F.slice(tokens, F.lit(1), (cut - 1).cast("int")))


def _pairs(tokens: Column) -> Column:
    """array<struct<k,v>>: each token split at its first '='."""
    return F.transform(
        tokens,
        lambda t: F.struct(
            F.substring_index(t, "=", 1).alias("k"),
            t.substr(F.instr(t, "=") + 1, F.length(t)).alias("v"),
        ),
    )


def attribute_map(tokens: Column) -> Column:
    """map<name,text> of a stop's kept tokens; a repeated name keeps its last
    value."""

    def build(pairs: Column) -> Column:
        names = F.reverse(F.transform(pairs, lambda p: p["k"]))
        last = F.filter(
            pairs, lambda p, i: i == F.size(pairs) - F.array_position(names, p["k"])
        )
        return F.map_from_entries(last)

    # the one-element array binds the pairs to a lambda variable, so they are
    # built once per stop rather than once per use
    return F.transform(F.array(_pairs(tokens)), build)[0]


def stop_tokens(value: Column | str) -> Column:
    """array<array<string>>: per stop, its ``name=value`` tokens up to the
    first token without '='.

    Null for a rejected line, so exploding it yields no stops.
    """
    s = strip_ws(value)
    inner = s.substr(F.lit(3), F.length(s) - 4)
    pieces = F.split(inner, r"\}\}\{\{", -1)
    # split first, then cut: the cut reads its tokens three times, and as a
    # bound lambda variable they are split only once
    tokens = F.transform(pieces, lambda p: F.split(p, r"\}\{", -1))
    return F.when(line_reason(value).isNull(), F.transform(tokens, _kept_tokens))


def raw_attribute(tokens: Column, name: str) -> Column:
    """Text after '=' of the last token named ``name``; null when absent.

    A token is named ``name`` exactly when it starts with ``name=`` (names of
    the log never contain '='), so no per-token split is needed.
    """
    prefix = name + "="
    last = F.try_element_at(F.filter(tokens, lambda t: t.startswith(prefix)), F.lit(-1))
    return last.substr(F.lit(len(prefix) + 1), F.length(last))


def typed_field(tokens: Column, field: StopField) -> Column:
    raw = raw_attribute(tokens, field.attribute)
    if field.kind == "bigint":
        return parse_integer(raw, "bigint")
    if field.kind == "int":
        return parse_integer(raw, "int")
    if field.kind == "date":
        return parse_date(raw)
    if field.kind == "decimal":
        return parse_decimal(raw)
    return non_empty(raw)


def is_complete(tokens: Column) -> Column:
    """True when route, stop_date, vehicle_type and weight all parse."""
    cond = F.lit(True)
    for name in COMPLETE_COLUMNS:
        cond = cond & typed_field(tokens, FIELD_BY_COLUMN[name]).isNotNull()
    return cond


def explode_stops(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stop: line_id, stop_pos, tokens and the ``keep`` line columns."""
    return lines.select(
        "line_id",
        *keep,
        F.posexplode(stop_tokens("value")).alias("stop_pos", "tokens"),
    )


def with_attrs(stops: DataFrame) -> DataFrame:
    """Replace a stop's tokens by its name-to-text map."""
    return stops.withColumn("attrs", attribute_map(F.col("tokens"))).drop("tokens")


def with_typed(stops: DataFrame, columns: tuple[str, ...] = STOP_COLUMNS) -> DataFrame:
    """Add typed stop columns read from ``tokens``."""
    tokens = F.col("tokens")
    return stops.select(
        "*", *[typed_field(tokens, FIELD_BY_COLUMN[c]).alias(c) for c in columns]
    )


def typed_stops(
    lines: DataFrame,
    columns: tuple[str, ...] = STOP_COLUMNS,
    keep: tuple[str, ...] = (),
    where: Column | None = None,
) -> DataFrame:
    """Distinct typed stops: line_id, stop_pos, ``keep`` and ``columns``.

    Only the requested columns are computed, ``where`` is applied, and then
    copies of a line are removed. Copies are identical rows, so removing them
    is a ``distinct`` over the projected columns: a hash aggregate whose
    shuffle carries typed values only, keyed on the near-unique line id.
    """
    stops = with_typed(explode_stops(lines, keep), columns)
    projected = stops.select("line_id", "stop_pos", *keep, *columns)
    if where is not None:
        projected = projected.where(where)
    return projected.distinct()


def complete_condition() -> Column:
    cond = F.lit(True)
    for c in COMPLETE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_stops(
    lines: DataFrame,
    columns: tuple[str, ...] = COMPLETE_COLUMNS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Distinct stops that have route, stop_date, vehicle_type and weight."""
    wanted = tuple(dict.fromkeys(COMPLETE_COLUMNS + tuple(columns)))
    return typed_stops(lines, wanted, keep, where=complete_condition())


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no stops: line_id, source_file, reason, raw value."""
    return (
        lines.select("line_id", "source_file", line_reason("value").alias("reason"), "value")
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def stop_log_ingest(lines: DataFrame) -> DataFrame:
    """Typed stops with the column set of the ingest table."""
    return typed_stops(lines)


def ingest_records(
    lines: DataFrame, drop_copies: bool = True, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Stops and quarantined lines of one parse, tagged by ``kind``.

    Rows with kind 'stop' carry the typed stop columns; rows with kind
    'reject' carry source_file, reason and the raw value. Writing this frame
    partitioned by ``kind`` stores both outputs in one pass over the log.
    ``drop_copies=False`` is for input whose copies are already gone (a
    stream deduplicated on line_id), where a ``distinct`` would turn into
    state that keeps every record. ``keep`` names line columns to carry along.
    """
    parsed = lines.select(
        *keep,
        "line_id",
        "source_file",
        "value",
        line_reason("value").alias("reason"),
        stop_tokens("value").alias("stops"),
    )
    stops = parsed.select(
        *keep, "line_id", F.posexplode_outer("stops").alias("stop_pos", "tokens"), "reason",
        "source_file", "value",
    )
    typed = with_typed(stops)
    is_stop = F.col("reason").isNull()
    out = typed.select(
        *keep,
        F.when(is_stop, F.lit("stop")).otherwise(F.lit("reject")).alias("kind"),
        "line_id",
        F.when(is_stop, F.col("stop_pos")).alias("stop_pos"),
        *[F.when(is_stop, F.col(c)).alias(c) for c in STOP_COLUMNS],
        F.when(~is_stop, F.col("source_file")).alias("source_file"),
        "reason",
        F.when(~is_stop, F.col("value")).alias("value"),
    )
    # copies of a line give identical records
    return out.distinct() if drop_copies else out


def with_line_stats(lines: DataFrame) -> DataFrame:
    """Per raw row: reason, number of stops and of incomplete stops.

    Counted inside the line's array of stops, so no explode is needed.
    """
    stops = stop_tokens("value")
    accepted = line_reason("value").isNull()
    return lines.select(
        "*",
        line_reason("value").alias("reason"),
        F.when(accepted, F.size(stops)).otherwise(F.lit(0)).alias("n_stops"),
        F.when(accepted, F.size(F.filter(stops, lambda m: ~is_complete(m))))
        .otherwise(F.lit(0))
        .alias("n_incomplete"),
    )


def distinct_lines(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per line_id with the given columns (copies carry equal values,
    so a hash ``distinct`` over them removes the copies)."""
    return lines.select("line_id", *columns).distinct()


__all__ = [
    "COMPLETE_COLUMNS",
    "REASON_BLANK",
    "REASON_MALFORMED",
    "STOP_COLUMNS",
    "STOP_FIELDS",
    "attribute_map",
    "complete_stops",
    "distinct_lines",
    "explode_stops",
    "ingest_records",
    "is_complete",
    "line_reason",
    "rejected_lines",
    "raw_attribute",
    "stop_log_ingest",
    "stop_tokens",
    "typed_field",
    "typed_stops",
    "with_attrs",
    "with_line_stats",
    "with_typed",
]
