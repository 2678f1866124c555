"""Jobs over the current serve log: current rows, cleaning, counts and checks.

Each public function takes a session and the folder holding the tables and
returns a lazy DataFrame; only the log's rows are counted beforehand, to size
the tasks.  Jobs compose by calling each other, so Catalyst sees one plan and
prunes every column a job does not use (the long ``note`` text never reaches a
shuffle unless asked for).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rallyscope.functions.parsing import (normalize_serve_type, parse_number,
                                          parse_whole, serial_to_date)
from rallyscope.operators.cleaning import clean_current, quarantine, rejection_reason
from rallyscope.operators.dedupe import latest_rows, parts_needed
from rallyscope.operators.profiles import guarded_share, rate_aggregates, score
from rallyscope.operators.ranking import most_frequent
from rallyscope.presets import CURRENT, OUTCOME_CODES
from rallyscope.session import ensure_checkpoint_dir
from rallyscope.sources.tables import SERVE_LOG, read_table


def serve_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "serve_log")


def latest_serves(spark: SparkSession, root: str) -> DataFrame:
    """Current table: the most recently recorded version of every serve."""
    return latest_rows(serve_log(spark, root)).select(*SERVE_LOG.fieldNames())


def clean_serves(spark: SparkSession, root: str) -> DataFrame:
    """Typed serves: latest version, parsed numbers, known servers with a speed."""
    return clean_current(latest_rows(serve_log(spark, root)))


def quarantine_serves(spark: SparkSession, root: str) -> DataFrame:
    """Latest serve rows that cleaning rejects, with the first reason."""
    return quarantine(latest_rows(serve_log(spark, root)))


def scored_serves(spark: SparkSession, root: str, weights: dict | None = None) -> DataFrame:
    """Clean serves with ``point_probability`` (current weights by default)."""
    return score(clean_serves(spark, root), weights)


def score_serves(spark: SparkSession, root: str) -> DataFrame:
    """Point probability of each clean serve."""
    return scored_serves(spark, root).select("serve_id", "server", "serve_speed",
                                             "point_probability")


def count_by_serve_type(spark: SparkSession, root: str) -> DataFrame:
    """Clean serves per serve type (NULL its own type)."""
    return (clean_serves(spark, root).groupBy("serve_type")
            .agg(F.count(F.lit(1)).alias("counts")))


def error_rate_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Serves and error share per (server, type); NULL if an outcome is missing."""
    return (clean_serves(spark, root).groupBy("server", "serve_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 guarded_share(F.col("pass_outcome") == "E", F.col("pass_outcome"))
                 .alias("error_perc")))


def main_serve_type(spark: SparkSession, root: str) -> DataFrame:
    """Each player's most-used serve type(s), ties kept."""
    return most_frequent(clean_serves(spark, root), ["server"], "serve_type")


def main_type_serves(spark: SparkSession, root: str) -> DataFrame:
    """Serves whose type is their player's most-used type (NULL matches NULL).

    The clean serves are written once and read twice, so the log is cleaned once.
    """
    ensure_checkpoint_dir(spark)
    clean = clean_serves(spark, root).select(
        "serve_id", "server", "serve_type", "serve_speed", "pass_outcome").checkpoint()
    main = most_frequent(clean, ["server"], "serve_type").select("server", "serve_type")
    c, m = clean.alias("c"), main.alias("m")
    cond = [F.col("c.server").eqNullSafe(F.col("m.server")),
            F.col("c.serve_type").eqNullSafe(F.col("m.serve_type"))]
    return (c.join(m, cond, "left_semi")
            .select("serve_id", "server", "serve_type", "serve_speed", "pass_outcome"))


def earn_rate_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Share of won points per (server, passer position); NULL if any is unknown."""
    return (clean_serves(spark, root).filter(F.col("passer_position").isNotNull())
            .groupBy("server", "passer_position")
            .agg(F.count(F.lit(1)).alias("serves"),
                 guarded_share(F.col("point_outcome"), F.col("point_outcome"))
                 .alias("earn_percentage")))


def count_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Serves per (server, passer position); NULL and the text 'null' differ."""
    return (clean_serves(spark, root).groupBy("server", "passer_position")
            .agg(F.count(F.lit(1)).alias("count")))


def refit_outcome_weights(spark: SparkSession, root: str) -> DataFrame:
    """Share of points won after each pass outcome, beside the weight that scores it now."""
    known = F.col("point_outcome").isNotNull()
    found = clean_serves(spark, root).groupBy("pass_outcome").agg(
        F.count("*").alias("serves"), F.count_if(known).alias("known_points"),
        F.count_if(F.col("point_outcome")).alias("_won"))
    weights = spark.createDataFrame(
        [(code, CURRENT.weights.get(code, 0.0)) for code in OUTCOME_CODES],
        "pass_outcome string, current_weight double")
    share = F.try_divide("_won", "known_points")
    return weights.join(found, "pass_outcome", "left").select(
        "pass_outcome", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("serves", "known_points")),
        share.alias("won_share"), "current_weight", (share - F.col("current_weight")).alias("change"))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per column of the raw log, NULL counting as one value.

    Every column is unpivoted to (column_name, value text) and deduplicated
    with a map-side combined aggregate; text casts of these types are
    one-to-one, so distinct texts are distinct values.

    A task remembers every value it has met.  A large log is therefore dealt
    out by groups of serves, deduplicated within each group, and only then
    dealt out by value, each time into more parts the more rows it has.
    """
    raw = serve_log(spark, root)
    names = raw.columns
    cell = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in names])).alias("_cell")
    if parts := parts_needed(raw, per_share=3):  # a row brings several values of its own
        group = F.pmod(F.xxhash64("serve_id"), F.lit(parts * 64)).alias("_group")
        stacked = (raw.select("*", group).repartition(parts, "_group").select("_group", cell)
                   .select("_group", "_cell.*").distinct()
                   .drop("_group").repartition(parts, "column_name", "value"))
    else:
        stacked = raw.select(cell).select("_cell.*")
    counts = (stacked.distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    # An empty log still has its columns.
    every = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in names])).alias("column_name"))
    return every.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0).cast("bigint")).alias("distinct_values"))


def serve_outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per player, the share of serves by outcome code ('other' for junk)."""
    outcome = F.when(F.col("pass_outcome").isin(*OUTCOME_CODES),
                     F.col("pass_outcome")).otherwise(F.lit("other"))
    counts = (clean_serves(spark, root).groupBy("server", outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("serves")))
    total = F.sum("serves").over(Window.partitionBy("server"))
    return counts.withColumn("share", F.col("serves") / total)


def serve_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw serve-type spelling, its cleaned label and its row count."""
    return (serve_log(spark, root).filter(F.col("serve_type").isNotNull())
            .groupBy(F.col("serve_type").alias("raw_serve_type"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("label", normalize_serve_type("raw_serve_type"))
            .select("raw_serve_type", "label", "rows"))


def serve_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar date of each serve and how many days later it was entered."""
    latest = latest_rows(serve_log(spark, root))
    day = serial_to_date("date")
    return latest.select(
        "serve_id", day.alias("serve_date"),
        F.date_diff(F.to_date("recorded_at"), day).cast("int").alias("days_late"))


# Parse rule of each validated raw column; a row fails when the rule is NULL.
def _validation_rules():
    return {
        "server": parse_whole("server"),
        "serve_speed": parse_number("serve_speed"),
        "server_position": parse_whole("server_position"),
        "reciever_position": parse_whole("reciever_position"),
        "date": parse_number("date"),
        "pass_outcome": F.when(F.col("pass_outcome").isin(*OUTCOME_CODES), F.lit(1)),
        "point_outcome": F.col("point_outcome"),
    }


def validate_serve_log(spark: SparkSession, root: str) -> DataFrame:
    """Per raw column, the latest rows whose text fails the column's rule."""
    latest = latest_rows(serve_log(spark, root))
    rules = _validation_rules()
    counts = latest.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.count_if(rule.isNull()).alias(name)
                          for name, rule in rules.items()])
    long = counts.unpivot(["rows"], list(rules), "column_name", "failed")
    return long.select("column_name", "rows", F.col("failed").cast("bigint").alias("failed"),
                       F.try_divide("failed", "rows").alias("failed_share"))


def upload_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per workbook: stored rows, exact repeats, corrected serves, rejected serves.

    One chain over the log: rows collapse to (file, serve, version) with a
    copy count - a map-side combined aggregate, so even a serve re-uploaded
    millions of times costs one row per task - then a window over each
    serve's few versions tells whether cleaning rejects the latest one, which
    counts for every file that holds the serve, and two small aggregates roll
    that up per file.
    """
    raw = serve_log(spark, root)
    versions = (raw.groupBy("source_file", "serve_id", "recorded_at")
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.max("server").alias("server"), F.max("serve_speed").alias("serve_speed")))
    serve = Window.partitionBy("serve_id")
    newest = F.row_number().over(serve.orderBy(F.col("recorded_at").desc())) == 1
    marked = versions.withColumn(
        "_rejected", (newest & rejection_reason().isNotNull()).cast("int")).withColumn(
        "_rejected", F.max("_rejected").over(serve))
    per_serve = (marked.groupBy("source_file", "serve_id")
                 .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"),
                      F.max("_rejected").alias("_rejected")))
    per_file = (per_serve.groupBy("source_file")
                .agg(F.sum("_rows").alias("rows"), F.sum("_versions").alias("_pairs"),
                     F.count_if(F.col("_versions") > 1).alias("corrected_serves"),
                     F.sum("_rejected").alias("rejected_serves")))
    return per_file.select(
        "source_file", F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_pairs")).cast("bigint").alias("repeated_rows"),
        F.col("corrected_serves").cast("bigint").alias("corrected_serves"),
        F.col("rejected_serves").cast("bigint").alias("rejected_serves"))


def player_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per match and player: serves and rates, with match date and opponent."""
    per = (scored_serves(spark, root).groupBy("match_id", "server")
           .agg(*rate_aggregates(names=("avg_prob", "err_perc", "ace_perc"))))
    matches = read_table(spark, root, "matches").select("match_id", "match_date", "opponent")
    return (per.join(matches, "match_id", "left")
            .select("match_id", "server", "match_date", "opponent", "serves",
                    "avg_prob", "err_perc", "ace_perc"))


def slice_rate_cube(spark: SparkSession, root: str) -> DataFrame:
    """Serves and rates for every (server, type, origin, target) present."""
    return (scored_serves(spark, root)
            .groupBy("server", "serve_type", "server_position", "reciever_position")
            .agg(*rate_aggregates(names=("avg_prob", "err_perc", "ace_perc"))))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile speed per player.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    combines map-side and a hot player costs no more than any other.
    """
    q = F.percentile_approx("serve_speed", [0.1, 0.5, 0.9], 10000)
    return (clean_serves(spark, root).groupBy("server")
            .agg(F.count(F.lit(1)).alias("serves"), q.alias("_q"))
            .select("server", "serves", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))
