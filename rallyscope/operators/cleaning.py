"""Cleaning of raw serve logs into typed serves.

All steps are narrow projections and filters, so cleaning never shuffles by
itself; the only shuffle is the dedupe on ``serve_id`` that precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyscope.functions.parsing import (normalize_serve_type, parse_flag,
                                          parse_number, parse_whole, serial_to_date,
                                          whole_number)
from rallyscope.operators.dedupe import latest_rows
from rallyscope.presets import EXCLUDED_SERVERS

CLEAN_COLUMNS = [
    "serve_id", "match_id", "server", "serve_type", "serve_speed", "server_position",
    "reciever_position", "pass_outcome", "point_outcome", "passer_position",
    "passer_hands_arms", "recorded_at",
]

LEGACY_CLEAN_COLUMNS = [
    "serve_id", "serve_date", "server", "serve_type", "serve_speed", "server_position",
    "reciever_position", "pass_outcome", "point_outcome", "passer_position",
    "serve_tape", "seam_positioning",
]


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Parse the numeric text columns and normalise ``serve_type`` in place.

    Each text is parsed once into a double in a lower projection; the whole
    number checks then read that double instead of re-parsing the text.
    """
    whole = ["server", "server_position", "reciever_position"]
    parsed = df.withColumns({f"_num_{c}": parse_number(c) for c in whole})
    return parsed.withColumns({
        "server": whole_number(F.col("_num_server")),
        "serve_type": normalize_serve_type("serve_type"),
        "serve_speed": parse_number("serve_speed"),
        "server_position": whole_number(F.col("_num_server_position")),
        "reciever_position": whole_number(F.col("_num_reciever_position")),
    }).drop(*[f"_num_{c}" for c in whole])


def keep_servers(df: DataFrame, excluded=EXCLUDED_SERVERS) -> DataFrame:
    """Drop rows without a team server or without a speed.

    Each column appears once in the condition (``NOT IN`` of a NULL server
    is NULL, which the ``coalesce`` turns into a drop), because Catalyst
    inlines the parsing expressions into this filter.
    """
    team_server = F.coalesce(~F.col("server").isin(list(excluded)), F.lit(False))
    return df.filter(team_server & F.col("serve_speed").isNotNull())


def clean_current(latest: DataFrame, excluded=EXCLUDED_SERVERS,
                  columns: list[str] | None = None) -> DataFrame:
    """Typed, filtered serves from rows that are already one per serve."""
    cols = CLEAN_COLUMNS if columns is None else columns
    return keep_servers(with_typed_columns(latest), excluded).select(*cols)


def clean_serves(serve_log: DataFrame, excluded=EXCLUDED_SERVERS) -> DataFrame:
    """Raw serve log to clean serves: latest version, typed, filtered."""
    return clean_current(latest_rows(serve_log), excluded)


def rejection_reason(excluded=EXCLUDED_SERVERS) -> F.Column:
    """First reason a latest serve row fails cleaning, NULL if it passes."""
    server = parse_whole("server")
    speed = parse_number("serve_speed")
    return (F.when(server.isNull(), F.lit("bad_server"))
             .when(server.isin(list(excluded)), F.lit("excluded_server"))
             .when(speed.isNull(), F.lit("bad_speed")))


def quarantine(latest: DataFrame, excluded=EXCLUDED_SERVERS) -> DataFrame:
    """Latest serve rows that cleaning rejects, with raw text and reason."""
    return (latest.withColumn("reason", rejection_reason(excluded))
                  .filter(F.col("reason").isNotNull())
                  .select("serve_id", "reason", "server", "serve_speed"))


def legacy_typed(legacy: DataFrame) -> DataFrame:
    """Legacy columns under current names, parsed, outcomes not yet filled."""
    spaced = F.replace(F.col("serve_type"), F.lit("_"), F.lit(" "))
    return legacy.select(
        "serve_id",
        serial_to_date("date").alias("serve_date"),
        parse_whole("server").alias("server"),
        F.when(spaced.isin("cut spin", "Cut Spin"), F.lit("spin")).otherwise(spaced)
         .alias("serve_type"),
        parse_number("serve_speed").alias("serve_speed"),
        parse_whole("serve_from").alias("server_position"),
        parse_whole("server_to").alias("reciever_position"),
        F.col("serve_outcome").alias("raw_outcome"),
        parse_flag("point_outcome").alias("point_outcome"),
        "passer_position", "serve_tape", "seam_positioning",
    )


def clean_legacy(legacy: DataFrame, excluded=EXCLUDED_SERVERS) -> DataFrame:
    """Legacy sheet in the current clean schema (an error is coded 'E')."""
    typed = keep_servers(legacy_typed(legacy), excluded)
    filled = F.when(F.col("raw_outcome").isNull() | (F.col("raw_outcome") == ""),
                    F.lit("E")).otherwise(F.col("raw_outcome"))
    return typed.withColumn("pass_outcome", filled).select(*LEGACY_CLEAN_COLUMNS)
