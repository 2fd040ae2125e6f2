"""National polling-station feed: raw station rows to turnout and vote facts.

The feed arrives long: one row per station, election and party label, with
the station's turnout repeated on every party row. The plan is

    scan as text -> clean (pad codes, normalise labels, parse counts)
    -> drop repeated rows -> split turnout from votes -> split overseas
    -> roll up resident stations to section, municipality, province, region.

Station rows cross the network once: cleaning brings the rows of a section
together, and repeated-row removal, station votes, station figures and the
sums per section all work on them in place. Only sums go on to the larger
territories. The number of parts grows with the feed, so that each fits in
the memory of its task. Copies of a row meet in one task, which keeps one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import CODE_WIDTHS, pad_code
from ..functions.numbers import parse_int
from ..functions.text import canonical_place_name, normalize_label
from ..operators.quality import Rule, raise_on_errors, rule_counts
from ..operators.relational import union_feeds
from ..operators.rollup import LEVELS_BY_NAME, STANDARD_LEVELS, null_negative, rollup_levels
from ..session import materialize, store
from ..tables import has_table, read_text_table

ELECTION = ["tipo_eleccion", "anno", "mes"]
CODES = list(CODE_WIDTHS)
STATION = ELECTION + CODES + ["codigo_mesa"]
LABELS = ["siglas", "denominacion"]
COUNTS = ["censo_ine", "votos_candidaturas", "votos_blancos", "votos_nulos", "votos"]
MEASURES = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos"]
DELIVERY = ["source_file", "loaded_at"]
#: Station rows that one task groups in memory.
ROWS_PER_TASK = 200_000


def read_station_feed(spark: SparkSession, root: str) -> DataFrame:
    """The national station feed with every content column as text."""
    return read_text_table(spark, root, "station_results")


def is_overseas(municipio_col) -> F.Column:
    """Overseas voters are filed under the pseudo-municipality CERA."""
    return F.upper(F.trim(municipio_col)) == "CERA"


def clean_station_rows(raw: DataFrame) -> DataFrame:
    """Typed, normalised station rows with repeated rows counted once.

    Codes are trimmed and zero-padded (never truncated), labels normalised,
    counts parsed (bad text becomes null). Rows equal in every column other
    than the delivery columns (path and landing time) are one row, so a file
    delivered twice is counted once.
    """
    cleaned = raw.select(
        *[F.trim(c).alias(c) for c in ELECTION],
        *[pad_code(c, w).alias(c) for c, w in CODE_WIDTHS.items()],
        F.trim("codigo_mesa").alias("codigo_mesa"),
        F.col("municipio"),
        *[parse_int(c).alias(c) for c in COUNTS],
        normalize_label("siglas").alias("siglas"),
        normalize_label("denominacion").alias("denominacion"),
    )
    # Whatever groups by section or finer needs no further shuffle after this one.
    parts = raw.count() // ROWS_PER_TASK + 1
    return (cleaned.repartition(parts, *ELECTION, *CODES).dropDuplicates()
            .withColumn("overseas", F.coalesce(is_overseas(F.col("municipio")), F.lit(False))))


def station_votes(rows: DataFrame) -> DataFrame:
    """One row per election, station and normalised label pair; votes summed."""
    return rows.groupBy(*STATION, *LABELS).agg(
        F.sum("votos").alias("votos"), F.bool_or("overseas").alias("overseas"))


def station_figures(rows: DataFrame) -> DataFrame:
    """Turnout once per election and station (largest value where rows disagree)."""
    st = rows.groupBy(*STATION).agg(
        F.max("censo_ine").alias("censo_ine"),
        F.max("votos_candidaturas").alias("votos_candidaturas"),
        F.max("votos_blancos").alias("votos_blancos"),
        F.max("votos_nulos").alias("votos_nulos"),
        F.bool_or("overseas").alias("overseas"))
    validos = F.col("votos_candidaturas") + F.col("votos_blancos")
    return st.select(
        *STATION, "censo_ine",
        validos.alias("votos_validos"),
        (F.col("censo_ine") - validos - F.col("votos_nulos")).alias("abstenciones"),
        "votos_blancos", "votos_nulos", "overseas", "votos_candidaturas")


def resident(df: DataFrame) -> DataFrame:
    return df.where(~F.col("overseas"))


def turnout_facts(stations: DataFrame, levels=STANDARD_LEVELS) -> DataFrame:
    """Resident turnout at every level; negative abstention nulled after summing."""
    facts = rollup_levels(resident(stations), ELECTION, MEASURES, levels=levels)
    return facts.withColumn("abstenciones", null_negative("abstenciones"))


def vote_facts(votes: DataFrame, levels=STANDARD_LEVELS) -> DataFrame:
    """Resident votes per label pair at every level; a null label is its own group."""
    return rollup_levels(resident(votes), ELECTION + LABELS, ["votos"], levels=levels)


def stored_facts(rows: DataFrame, levels=STANDARD_LEVELS, vote_levels=STANDARD_LEVELS) -> tuple[DataFrame, DataFrame]:
    """Resident turnout and vote facts of cleaned rows, for jobs that read them more than once.

    Both are written together, so that the station rows cross the network once for both.
    """
    facts = {"resumen": turnout_facts(station_figures(rows), levels), "votos": vote_facts(station_votes(rows), vote_levels)}
    written = store(union_feeds([df.withColumn("hecho", F.lit(name)) for name, df in facts.items()]))
    turnout, votes = (written.where(F.col("hecho") == name).select(*df.columns) for name, df in facts.items())
    return turnout, votes


def _order_facts(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ELECTION + ["nivel"] + CODES + (extra or [])
    return df.select(*cols, *[c for c in df.columns if c not in cols])


# ---------------------------------------------------------------- queries

def station_clean(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned station votes: one row per election, station and label pair."""
    return station_votes(clean_station_rows(read_station_feed(spark, root))).select(
        *STATION, *LABELS, F.col("votos").cast("bigint"), "overseas")


def station_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Turnout once per election and station, kept although repeated per party row."""
    return station_figures(clean_station_rows(read_station_feed(spark, root))).drop("votos_candidaturas")


def turnout_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Resident turnout at section, municipality, province and region level."""
    stations = station_figures(clean_station_rows(read_station_feed(spark, root)))
    return _order_facts(turnout_facts(stations))


def votes_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Resident votes per label pair at section, municipality, province and region level."""
    votes = station_votes(clean_station_rows(read_station_feed(spark, root)))
    return vote_facts(votes).select(*ELECTION, "nivel", *CODES, *LABELS, "votos")


def overseas_figures(stations: DataFrame) -> DataFrame:
    """Overseas turnout per election and province, apart from resident totals."""
    return (stations.where(F.col("overseas"))
            .groupBy(*ELECTION, "codigo_ccaa", "codigo_provincia")
            .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES]))


def overseas_turnout(spark: SparkSession, root: str) -> DataFrame:
    """Turnout of overseas voters per election and province."""
    return overseas_figures(station_figures(clean_station_rows(read_station_feed(spark, root))))


def turnout_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("negative_measure", "error",
             (c("censo_ine") < 0) | (c("votos_validos") < 0) | (c("abstenciones") < 0)
             | (c("votos_blancos") < 0) | (c("votos_nulos") < 0)),
        Rule("blank_over_valid", "error", c("votos_blancos") > c("votos_validos")),
        Rule("null_core", "warning",
             c("censo_ine").isNull() | c("votos_validos").isNull() | c("abstenciones").isNull()),
        Rule("over_electorate", "warning",
             (c("abstenciones") + c("votos_validos")) > c("censo_ine")),
        Rule("spoiled_over_valid", "warning", c("votos_nulos") > c("votos_validos")),
    ]


def vote_rules() -> list[Rule]:
    c = F.col
    return [
        Rule("both_labels_null", "error", c("siglas").isNull() & c("denominacion").isNull()),
        Rule("negative_votes", "error", c("votos") < 0),
        Rule("null_votes", "warning", c("votos").isNull()),
    ]


def turnout_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Turnout rule violations of the rolled-up facts, as errors and warnings."""
    return rule_counts(turnout_rollup(spark, root), turnout_rules())


def votes_rule_checks(spark: SparkSession, root: str) -> DataFrame:
    """Vote-row rule violations of the cleaned station votes."""
    return rule_counts(station_clean(spark, root), vote_rules())


def run_national_feed(spark: SparkSession, root: str) -> DataFrame:
    """The national feed job as a query: validated resident turnout facts.

    Turnout rules are checked before the facts are returned; an error stops
    the job. ``write_national_feed`` also publishes the side outputs.
    """
    facts = materialize(turnout_rollup(spark, root))  # checked and returned: computed once
    raise_on_errors(rule_counts(facts, turnout_rules()), "turnout rules")
    return facts


def write_national_feed(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Run the whole national feed and publish its outputs under ``out``.

    Outputs (all replaced on every run, facts partitioned by election):
    ``info`` turnout facts, ``votos`` vote facts by label pair,
    ``cera`` overseas figures, ``checks`` the validation report,
    ``sin_partido`` the station votes without any label, which are no part of
    the vote facts and their checks, and ``review_unknown_parties`` the labels
    with no catalogue party (when the catalogue is present). Errors in the
    checks stop the job before any fact is written.
    """
    from .quality import schema_report, duplicate_counts
    raw = read_station_feed(spark, root)
    schema = schema_report(spark, raw)
    missing = [r["column"] for r in schema.where(F.col("status") == "missing").collect()]
    if missing:
        raise RuntimeError(f"station feed lacks required columns: {missing}")
    rows = clean_station_rows(raw)
    # Checks and outputs read the cleaned stations and votes, not the feed.
    stations = materialize(station_figures(rows))
    all_votes = materialize(station_votes(rows))
    has_label = F.col("siglas").isNotNull() | F.col("denominacion").isNotNull()
    votes = all_votes.where(has_label)
    info = materialize(_order_facts(turnout_facts(stations)))
    votos = vote_facts(votes)
    checks = (rule_counts(info, turnout_rules()).withColumn("fact", F.lit("info"))
              .unionByName(rule_counts(votes, vote_rules()).withColumn("fact", F.lit("votos"))))
    checks = checks.unionByName(
        duplicate_counts(rows.drop("overseas"), ELECTION + CODES + ["codigo_mesa"] + LABELS)
        .withColumn("fact", F.lit("station_rows")))
    checks = materialize(checks)
    raise_on_errors(checks, "national feed checks")
    paths = {name: f"{out}/{name}" for name in ("info", "votos", "cera", "checks", "sin_partido")}
    info.write.mode("overwrite").partitionBy(*ELECTION).parquet(paths["info"])
    votos.write.mode("overwrite").partitionBy(*ELECTION).parquet(paths["votos"])
    overseas_figures(stations).write.mode("overwrite").partitionBy(*ELECTION).parquet(paths["cera"])
    checks.write.mode("overwrite").parquet(paths["checks"])
    all_votes.where(~has_label).write.mode("overwrite").parquet(paths["sin_partido"])
    if has_table(spark, root, "party_catalogue"):
        from .parties import unmatched_labels
        review = unmatched_labels(spark, root, votes)
        paths["review_unknown_parties"] = f"{out}/review_unknown_parties"
        review.write.mode("overwrite").option("header", True).csv(paths["review_unknown_parties"])
    return paths


def write_station_clean(spark: SparkSession, root: str, out: str) -> str:
    """Write the cleaned station table partitioned by election (replacing it)."""
    station_clean(spark, root).write.mode("overwrite").partitionBy(*ELECTION).parquet(out)
    return out


def residual_party_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per station: declared party votes less the votes listed by party."""
    rows = clean_station_rows(read_station_feed(spark, root))
    st = rows.groupBy(*STATION).agg(
        F.max("votos_candidaturas").alias("declared"),
        F.coalesce(F.sum("votos"), F.lit(0)).alias("listed"))
    return st.select(*STATION, F.col("declared").cast("bigint"), F.col("listed").cast("bigint"),
                     (F.col("declared") - F.col("listed")).cast("bigint").alias("residual"))


def station_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each party row with its station's party total and the derived blank ballots."""
    rows = clean_station_rows(read_station_feed(spark, root))
    votes = rows.groupBy(*STATION, *LABELS).agg(
        F.sum("votos").alias("votos"), *[F.max(c).alias(c) for c in ("votos_candidaturas", "votos_blancos")])
    w = Window.partitionBy(*STATION)
    # The station's figures come from its own rows, in the same window: no row is moved to join them.
    out = votes.select(
        *STATION, *LABELS, F.col("votos").cast("bigint").alias("votos"),
        F.sum("votos").over(w).alias("party_total"),
        F.bool_or(F.col("votos").isNull()).over(w).alias("__anynull"),
        (F.max("votos_candidaturas").over(w) + F.max("votos_blancos").over(w)).alias("votos_validos"))
    return out.select(
        *STATION, *LABELS, "votos",
        F.col("party_total").cast("bigint"),
        F.when(~F.col("__anynull"), F.col("party_total")).cast("bigint").alias("strict_total"),
        (F.col("votos_validos") - F.col("party_total")).cast("bigint").alias("blank_derived"))


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Normalised label pairs delivered under more than one raw spelling."""
    raw = read_station_feed(spark, root).select("siglas", "denominacion")
    grouped = raw.groupBy(normalize_label("siglas").alias("siglas"),
                          normalize_label("denominacion").alias("denominacion")).agg(
        F.count_distinct(F.struct("siglas", "denominacion")).alias("n_spellings"),
        F.count(F.lit(1)).alias("n_rows"))
    return grouped.where(F.col("n_spellings") > 1).select(
        "siglas", "denominacion", F.col("n_spellings").cast("bigint"), F.col("n_rows").cast("bigint"))


def municipality_names(spark: SparkSession, root: str) -> DataFrame:
    """One name per municipality code: the most recently delivered spelling wins."""
    raw = read_station_feed(spark, root)
    res = raw.where(~F.coalesce(is_overseas(F.col("municipio")), F.lit(False))).select(
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        pad_code("codigo_municipio", 3).alias("codigo_municipio"),
        F.trim("municipio").alias("municipio"), "loaded_at")
    return res.groupBy("codigo_provincia", "codigo_municipio").agg(
        F.max_by("municipio", F.struct("loaded_at", "municipio")).alias("municipio"))


def place_name_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered municipality name with its canonical form."""
    names = read_station_feed(spark, root).select("municipio").distinct()
    return names.select("municipio", canonical_place_name("municipio").alias("nombre_canonico"))


# raw/<type><YYYY><MM>/<region>/mesas_<province>_<batch>[_reenvio].csv
PATH_PATTERN = r"^raw/([A-Za-z])([0-9]{4})([0-9]{2})/([^/]+)/mesas_([0-9]+)_([^/]*?)(_reenvio)?\.csv$"


def path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Election type, year, month, region and province read from each landed path."""
    paths = read_station_feed(spark, root).select("source_file").distinct()
    fits = F.col("source_file").rlike(PATH_PATTERN)

    def part(i):
        return F.when(fits, F.regexp_extract("source_file", PATH_PATTERN, i))

    return paths.select(
        "source_file",
        part(1).alias("tipo_eleccion"), part(2).alias("anno"), part(3).alias("mes"),
        part(4).alias("codigo_ccaa"), part(5).alias("codigo_provincia"),
        (fits & F.col("source_file").endswith("_reenvio.csv")).alias("redelivered"))


def file_identity(c) -> F.Column:
    """The landing file a path stands for, a redelivery marker removed."""
    return F.regexp_replace(c, r"_reenvio\.csv$", ".csv")


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once, and whether a later copy changes any row."""
    raw = read_station_feed(spark, root).withColumn("file_identity", file_identity(F.col("source_file")))
    copies = raw.groupBy("file_identity").agg(
        F.count_distinct("source_file").alias("copies"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded")).where(F.col("copies") > 1)
    content = [c for c in raw.columns if c not in DELIVERY + ["file_identity"]]
    multi = raw.join(copies.select("file_identity", "copies"), "file_identity", "left_semi")
    per_copy = multi.groupBy("file_identity", "source_file", *content).agg(F.count(F.lit(1)).alias("n"))
    per_row = per_copy.groupBy("file_identity", *content).agg(
        F.count(F.lit(1)).alias("in_copies"), F.min("n").alias("lo"), F.max("n").alias("hi"))
    flagged = per_row.join(copies.select("file_identity", "copies"), "file_identity").groupBy(
        "file_identity").agg(
        F.bool_or((F.col("in_copies") < F.col("copies")) | (F.col("lo") != F.col("hi"))).alias("changed"))
    return copies.join(flagged, "file_identity", "left").select(
        "file_identity", F.col("copies").cast("bigint"), "first_loaded", "last_loaded",
        F.coalesce("changed", F.lit(False)).alias("changed"))


def family_level_votes(votes: DataFrame, level: str) -> DataFrame:
    """Resident station votes summed to one named level (no double counting)."""
    return vote_facts(votes, levels=(LEVELS_BY_NAME[level],))
