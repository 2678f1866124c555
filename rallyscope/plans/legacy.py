"""Jobs over the older sheet layout and the modelling inputs derived from it.

The legacy sheet names the zones ``serve_from`` / ``server_to`` and the
outcome ``serve_outcome`` (an error is a blank cell).  These jobs bring it
to the current schema, tag seam serves, reproduce the report's fixed slice,
and prepare the modelling frame: level tables, an exact seeded split and
one-hot design rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyscope.functions.parsing import parse_flag, parse_number, parse_whole
from rallyscope.operators.cleaning import clean_legacy, keep_servers, legacy_typed, quarantine
from rallyscope.operators.features import level_number, level_table
from rallyscope.operators.reshape import to_long
from rallyscope.operators.sampling import exact_sample_flag, ordered_row_ids
from rallyscope.operators.smoothing import CURVE_RATES, kernel_smooth
from rallyscope.operators.profiles import score, speed_profile
from rallyscope.functions.parsing import not_in
from rallyscope.plans.serves import clean_serves
from rallyscope.presets import EXCLUDED_SERVERS, REPORT
from rallyscope.sources.tables import read_table

# Categorical columns of the modelling frame, in frame order.
FACTOR_COLUMNS = ["server", "serve_type", "serve_from", "server_to", "serve_outcome",
                  "passer_position", "serve_tape", "seam_positioning"]
# Numeric predictors of the modelling frame.
NUMERIC_COLUMNS = ["serve_speed"]
TRAIN_SHARE = 0.70
SPLIT_SEED = 1234


def legacy_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_serve_log")


def clean_legacy_serves(spark: SparkSession, root: str) -> DataFrame:
    """The legacy sheet in the current clean schema."""
    return clean_legacy(legacy_log(spark, root))


def quarantine_legacy_serves(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows that the legacy cleaning drops, with the first reason.

    The same rules as for the current log (server not a whole number,
    server 0 or 99, speed not a number), applied to every legacy row; the
    legacy sheet holds one row per serve, so nothing is superseded.  Together
    with ``clean_legacy_serves`` it accounts for every legacy row.
    """
    return quarantine(legacy_log(spark, root))


def unify_serve_logs(spark: SparkSession, root: str) -> DataFrame:
    """Current and legacy clean serves in one table, tagged by source."""
    common = ["serve_id", "server", "serve_type", "serve_speed", "server_position",
              "reciever_position", "pass_outcome", "point_outcome", "passer_position"]
    current = clean_serves(spark, root).select(F.lit("current").alias("source"), *common)
    legacy = clean_legacy_serves(spark, root).select(F.lit("legacy").alias("source"), *common)
    return current.unionByName(legacy)


def missing_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Legacy error share per (server, type): the share of blank outcomes."""
    typed = keep_servers(legacy_typed(legacy_log(spark, root)), EXCLUDED_SERVERS)
    blank = F.col("raw_outcome").isNull() | (F.col("raw_outcome") == "")
    return (typed.groupBy("server", "serve_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 (F.count_if(blank) / F.count(F.lit(1))).alias("error_perc")))


def seam_zone(spark: SparkSession, root: str) -> DataFrame:
    """'1-6' for serves to zone 1 received by a left-side passer, else '7'."""
    legacy = legacy_log(spark, root)
    seam = (F.col("server_to") == "1") & F.col("passer_position").isin("LL", "LC", "LH")
    known = F.col("server_to").isNotNull() & F.col("passer_position").isNotNull()
    return legacy.select("serve_id", F.when(known & seam, F.lit("1-6"))
                         .when(known, F.lit("7")).alias("zone"))


def fixed_slice_curves(spark: SparkSession, root: str, server: int = 2,
                       serve_type: str = "spin", origin: int = 1) -> DataFrame:
    """The season report's slice: one player, one type, one origin, h = 5."""
    clean = clean_legacy(legacy_log(spark, root), REPORT.excluded_servers)
    chosen = clean.filter((F.col("server") == server) & (F.col("serve_type") == serve_type)
                          & (F.col("server_position") == origin))
    profile = speed_profile(score(chosen, REPORT.weights), ["server"])
    curves = kernel_smooth(profile, ["server"], CURVE_RATES, REPORT.bandwidth).drop("j")
    return to_long(curves.drop("server"), ["serve_velocity"])


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows ready for modelling: recoded, with a win label and a known server."""
    frame = legacy_log(spark, root).select(
        "serve_id", "date",
        parse_whole("server").alias("server"),
        F.when(F.col("serve_type") == "cut_spin", F.lit("spin"))
         .otherwise(F.col("serve_type")).alias("serve_type"),
        "serve_speed", "serve_from", "server_to", "serve_outcome", "passer_position",
        "serve_tape", "seam_positioning", "serve_outcome_overpass",
        F.when(parse_flag("point_outcome"), F.lit(1.0))
         .when(~parse_flag("point_outcome"), F.lit(0.0)).alias("label"))
    return frame.filter(F.col("server").isNotNull() & F.col("label").isNotNull()
                        & not_in("server", EXCLUDED_SERVERS))


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Legacy rows ready for modelling, numbered 1..N by serve_id."""
    rows = model_rows(spark, root)
    return ordered_row_ids(rows, ["serve_id"]).select("serve_id", "row_id", *rows.columns[1:])


def factor_levels(spark: SparkSession, root: str) -> DataFrame:
    """Level table of every categorical modelling column."""
    return level_table(model_rows(spark, root), FACTOR_COLUMNS)


def split_rows(frame: DataFrame, share: float = TRAIN_SHARE, seed: int = SPLIT_SEED
               ) -> DataFrame:
    """Add ``split`` = 'train' for exactly floor(N * share) seeded rows, else 'test'."""
    flagged = exact_sample_flag(frame, ["serve_id"], share, seed, name="_train")
    return flagged.withColumn("split", F.when(F.col("_train"), F.lit("train"))
                              .otherwise(F.lit("test"))).drop("_train")


def training_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded exact 70% training sample of the modelling frame."""
    return split_rows(model_rows(spark, root)).select("serve_id", "split")


def design_columns(levels: list[tuple[str, str, int]], factors: list[str],
                   numeric: list[str]) -> list[tuple[str, str, str | None]]:
    """Design column list (name, source column, level or None for numeric).

    Follows the frame order of ``factors`` then ``numeric``; without an
    intercept the first factor keeps all its levels, the others drop their
    baseline.
    """
    by_col: dict[str, list[tuple[int, str]]] = {}
    for col, level, idx in levels:
        by_col.setdefault(col, []).append((idx, level))
    out = []
    for i, col in enumerate(factors):
        for idx, level in sorted(by_col.get(col, [])):
            if i > 0 and idx == 1:
                continue
            out.append((f"{col}{level}", col, level))
    for col in numeric:
        out.append((col, col, None))
    return out


def complete_factors(frame: DataFrame) -> DataFrame:
    """Blank categorical cells as NULL: an error's outcome is stored either way."""
    return frame.withColumns({c: F.nullif(c, F.lit("")) for c in FACTOR_COLUMNS if c != "server"})


def design_rows(frame: DataFrame, columns: list[tuple[str, str, str | None]],
                factors: list[str], numeric: list[str]) -> DataFrame:
    """Sparse one-hot ``features`` for the complete rows of ``frame``.

    They hold the number of design columns (``size``), the ``indices`` of those that
    a row uses, counted from 0, and their ``values``.
    """
    typed = frame.withColumns({c: parse_number(c) for c in numeric})
    complete = typed.dropna(subset=factors + numeric)
    indices, values = [], []
    for col in factors + numeric:
        own = [(i, level) for i, (_, c, level) in enumerate(columns) if c == col]
        if not own:
            continue
        start = own[0][0]
        at = F.lit(start) if col in numeric else level_number(col, [level for _, level in own]) + start
        indices.append(at)
        values.append(F.col(col) if col in numeric else F.when(at.isNotNull(), 1.0))
    return complete.withColumn("features", F.struct(
        F.lit(len(columns)).alias("size"), F.array_compact(F.array(*indices)).alias("indices"),
        F.array_compact(F.array(*values)).alias("values")))


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One-hot design rows (no intercept) and the 0/1 label, train and test."""
    frame = complete_factors(split_rows(model_rows(spark, root)))
    levels = [(r["column_name"], r["level"], r["level_index"])
              for r in level_table(frame, FACTOR_COLUMNS).collect()]
    cols = design_columns(levels, FACTOR_COLUMNS, NUMERIC_COLUMNS)
    return (design_rows(frame, cols, FACTOR_COLUMNS, NUMERIC_COLUMNS)
            .select("serve_id", "split", "label", "features"))

