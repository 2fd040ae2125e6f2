"""Data-quality reports over the feeds and the rolled-up facts.

Every report is one or two aggregates over the whole table; only rule or
group counts come back. Incident detection computes all rules in a single
scan by turning each fact row into the list of rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.files import write_parquet_table
from ..tables import read_table
from . import national as N

# Columns every station feed must deliver.
REQUIRED_STATION_COLUMNS = ["tipo_eleccion", "anno", "mes", "codigo_ccaa", "codigo_provincia",
                            "codigo_municipio", "codigo_distrito", "codigo_seccion", "codigo_mesa",
                            "censo_ine", "votos_blancos", "votos_nulos", "siglas", "denominacion", "votos"]

NATURAL_KEY = N.ELECTION + N.CODES + ["codigo_mesa"] + N.LABELS
FACT_KEY = N.ELECTION + ["nivel"] + N.CODES


def schema_report(spark: SparkSession, df: DataFrame,
                  required: list[str] = REQUIRED_STATION_COLUMNS) -> DataFrame:
    """Required columns present or missing, other columns extra; empty tables flagged."""
    cols = df.columns
    rows = [(c, "present" if c in cols else "missing") for c in required]
    rows += [(c, "extra") for c in cols if c not in required]
    if df.isEmpty():
        rows.append((None, "empty"))
    return spark.createDataFrame(rows, "column string, status string")


def schema_check(spark: SparkSession, root: str) -> DataFrame:
    """The station feed's columns against the required set."""
    return schema_report(spark, N.read_station_feed(spark, root))


def duplicate_counts(rows: DataFrame, key: list[str]) -> DataFrame:
    """Rule-count form of a uniqueness check: rows beyond the first per key."""
    dup = rows.groupBy(*key).count().agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("v"))
    return dup.select(F.lit("duplicate_key").alias("rule"), F.lit("error").alias("severity"),
                      F.col("v").cast("bigint").alias("violations"))


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond the first per natural key, per file and over the whole feed."""
    raw = N.read_station_feed(spark, root).select("source_file", *NATURAL_KEY)
    # Rows of a key meet in parts whose number grows with the feed; both counts work on them in place.
    rows = raw.repartition(raw.count() // N.ROWS_PER_TASK + 1, *NATURAL_KEY)
    per_key_file = rows.groupBy("source_file", *NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key_file.groupBy("source_file").agg(
        F.sum(F.col("n") - 1).cast("bigint").alias("within_file"))
    across = per_key_file.groupBy(*NATURAL_KEY).agg(F.sum("n").alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("across_files"))
    total = per_file.agg(F.coalesce(F.sum("within_file"), F.lit(0)).cast("bigint").alias("within_file"))
    extra = (total.withColumn("across_files", F.lit(None).cast("bigint"))
             .unionByName(across.withColumn("within_file", F.lit(None).cast("bigint")))
             .agg(F.max("within_file").alias("within_file"), F.max("across_files").alias("across_files"))
             .select(F.lit(None).cast("string").alias("source_file"), "within_file", "across_files"))
    return per_file.select("source_file", "within_file",
                           F.lit(None).cast("bigint").alias("across_files")).unionByName(extra)


def fact_keys(turnout: DataFrame, votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    return turnout.select(*FACT_KEY).distinct(), votes.select(*FACT_KEY).distinct()


def key_coverage(turnout: DataFrame, votes: DataFrame) -> DataFrame:
    """(election, level, codes) keys present in only one of the two facts."""
    t, v = fact_keys(turnout, votes)
    both = t.withColumn("side", F.lit("turnout_only")).unionByName(v.withColumn("side", F.lit("votes_only")))
    return both.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("side")).where(
        F.col("n") == 1).select(*FACT_KEY, "side")


def info_votes_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Election-territory pairs present in only one of the turnout and vote facts."""
    return key_coverage(N.turnout_rollup(spark, root), N.votes_rollup(spark, root))


def coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct election-territory pairs and elections of each fact."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct(F.struct(*FACT_KEY)).cast("bigint").alias("n_pairs"),
            F.count_distinct(F.struct(*N.ELECTION)).cast("bigint").alias("n_elections")).select(
            F.lit(name).alias("fact"), "n_rows", "n_pairs", "n_elections")
    return counts(N.turnout_rollup(spark, root), "turnout").unionByName(
        counts(N.votes_rollup(spark, root), "votes"))


def detect_incidents(facts: DataFrame) -> DataFrame:
    """Turnout incidents per rule and election with case counts and the worst territory.

    Each fact row becomes the list of (rule, score) it breaks; the worst case
    has the highest score, then the smallest codes.
    """
    c = F.col
    excess = c("abstenciones") + c("votos_validos") - c("censo_ine")
    rules = [
        ("over_electorate", (c("abstenciones") + c("votos_validos")) > c("censo_ine"), excess),
        ("spoiled_over_valid", c("votos_nulos") > c("votos_validos"), c("votos_nulos") - c("votos_validos")),
        ("blank_over_valid", c("votos_blancos") > c("votos_validos"), c("votos_blancos") - c("votos_validos")),
        ("null_electorate", c("censo_ine").isNull(), F.lit(0).cast("bigint")),
        ("null_valid", c("votos_validos").isNull(), F.lit(0).cast("bigint")),
    ]
    hits = F.filter(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.coalesce(cond, F.lit(False)).alias("hit"),
                 score.cast("bigint").alias("score")) for name, cond, score in rules]),
        lambda x: x["hit"])
    exploded = facts.select(*N.ELECTION, "nivel", *N.CODES, F.explode(hits).alias("h"))
    codes = F.concat_ws("-", *[F.col(x) for x in N.CODES])
    ordering = F.struct((-F.col("h.score")).alias("s"), *[F.col(x) for x in N.CODES])
    return exploded.groupBy(F.col("h.rule").alias("rule"), *N.ELECTION).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_casos"),
        F.array_join(F.sort_array(F.collect_set("nivel")), " / ").alias("niveles"),
        F.min_by(codes, ordering).alias("worst_codes"))


def incident_detection(spark: SparkSession, root: str) -> DataFrame:
    """Turnout incidents of the rolled-up national facts."""
    return detect_incidents(N.turnout_rollup(spark, root))


def odd_section_codes(spark: SparkSession, root: str) -> DataFrame:
    """Section codes that start with neither 0 nor 9, or that end in a non-digit."""
    raw = N.read_station_feed(spark, root).select(
        "tipo_eleccion", "anno", F.trim("codigo_ccaa").alias("codigo_ccaa"),
        F.trim("codigo_seccion").alias("codigo_seccion"))
    first = F.substring("codigo_seccion", 1, 1)
    last = F.substring("codigo_seccion", -1, 1)
    flags = F.filter(F.array(
        F.when(~first.isin("0", "9"), F.lit("bad_start")),
        F.when(~last.rlike("^[0-9]$"), F.lit("bad_end"))), lambda x: x.isNotNull())
    return raw.select("*", F.explode(flags).alias("rule")).groupBy(
        "rule", "tipo_eleccion", "anno", "codigo_ccaa", "codigo_seccion").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def normalise_key(c) -> F.Column:
    """Object key with backslashes as '/', a leading './' removed, trimmed."""
    x = F.regexp_replace(c, r"\\", "/")
    x = F.regexp_replace(x, r"^\./", "")
    return F.trim(x)


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected keys (with size) against landed keys: status per key.

    ``expected`` has (key, size), ``actual`` has (key). Status is
    invalid_key (empty or containing ``..``), duplicate_key, missing,
    unexpected or ok. The size is kept only for keys listed once.
    """
    exp = expected.select(normalise_key(F.col("key")).alias("key"), "size").groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.first("size").alias("size"))
    act = actual.select(F.col("key")).distinct().withColumn("landed", F.lit(True))
    joined = exp.join(act, "key", "full")
    landed = F.coalesce(F.col("landed"), F.lit(False))
    status = (F.when(F.col("n").isNull(), F.lit("unexpected"))
              .when((F.col("key") == "") | F.col("key").contains(".."), F.lit("invalid_key"))
              .when(F.col("n") > 1, F.lit("duplicate_key"))
              .when(~landed, F.lit("missing"))
              .otherwise(F.lit("ok")))
    return joined.select("key", status.alias("status"),
                         F.when(F.col("n") == 1, F.col("size")).cast("bigint").alias("size"))


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """The expected file manifest against the files that actually landed."""
    expected = read_table(spark, root, "file_manifest")
    actual = N.read_station_feed(spark, root).select(F.col("source_file").alias("key"))
    return reconcile(expected, actual)


def pending_loads(spark: SparkSession, root: str) -> DataFrame:
    """National (election, province) pairs expected in the feed's span but not loaded.

    The province list is bounded by the two-character province code, so it
    is collected and every expected election is expanded over it.
    """
    from .elections import elections_dimension
    rows = N.clean_station_rows(N.read_station_feed(spark, root))
    span = rows.agg(F.min("anno").alias("lo"), F.max("anno").alias("hi")).first()
    provinces = [r["codigo_provincia"] for r in
                 rows.select("codigo_provincia").distinct().orderBy("codigo_provincia").collect()]
    elections = elections_dimension(spark, root).where(
        F.col("tipo_eleccion").isin("G", "L", "E") & (F.col("year") >= span["lo"]) & (F.col("year") <= span["hi"]))
    expected = elections.select("tipo_eleccion", F.col("year").alias("anno"), "mes").distinct().withColumn(
        "codigo_provincia", F.explode(F.array(*[F.lit(p) for p in provinces])))
    loaded = rows.where(~F.col("overseas")).select(*N.ELECTION, "codigo_provincia").distinct()
    return expected.join(loaded, N.ELECTION + ["codigo_provincia"], "left_anti")


# ------------------------------------------------------------- the published star

# (child table, key column, parent table, parent column, null allowed) of the star.
STAR_FOREIGN_KEYS = [
    ("resumen_territorial", "eleccion_id", "elecciones", "id", False),
    ("resumen_territorial", "territorio_id", "territorios", "id", False),
    ("votos_territoriales", "eleccion_id", "elecciones", "id", False),
    ("votos_territoriales", "territorio_id", "territorios", "id", False),
    ("votos_territoriales", "partido_id", "partidos", "id", False),
    ("elecciones", "tipo_eleccion", "tipos_eleccion", "codigo", False),
    ("elecciones_fuentes", "eleccion_id", "elecciones", "id", False),
    ("partidos", "partido_recode_id", "partidos_recode", "id", True),
]


def check_foreign_keys(star: dict[str, DataFrame], keys=STAR_FOREIGN_KEYS) -> DataFrame:
    """Rows of each child table whose key has no parent row, one count per key.

    Each check is an anti-join against the parent's distinct keys; all
    checks form one union, so the report is a single job. A null key is a
    violation unless the key allows nulls.
    """
    from ..operators.relational import union_feeds
    parts = []
    for child, col, parent, pcol, nullable in keys:
        rows = star[child].select(F.col(col).alias("__k"))
        if nullable:
            rows = rows.where(F.col("__k").isNotNull())
        parents = star[parent].select(F.col(pcol).alias("__k")).distinct()
        missing = rows.join(parents, "__k", "left_anti")
        parts.append(missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(f"{child}.{col}->{parent}.{pcol}").alias("rule"), F.lit("error").alias("severity"),
            "violations"))
    return union_feeds(parts)


COLOUR_PATTERN = r"^#[0-9A-Fa-f]{6}$"


def check_dimensions(star: dict[str, DataFrame]) -> DataFrame:
    """Value rules of the dimensions as (rule, severity, violations).

    Territories: code widths, constituency 99 exactly for regions and
    provinces, full code at most 13 characters. Families: colours
    ``#RRGGBB`` and non-empty family, name and bloc. Elections: a type, and
    a provenance row (a warning when missing).
    """
    from ..operators.quality import Rule, rule_counts
    t = star["territorios"]

    def blank(c: str) -> F.Column:
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    widths = [F.length(c) != w for c, w in
              [("codigo_ccaa", 2), ("codigo_provincia", 2), ("codigo_municipio", 3), ("codigo_distrito", 2),
               ("codigo_seccion", 4)]]
    top = F.col("tipo").isin("ccaa", "provincia")
    circ = F.col("codigo_circunscripcion")
    terr = rule_counts(t, [
        Rule("territory_code_width", "error", widths[0] | widths[1] | widths[2] | widths[3] | widths[4]),
        Rule("constituency_of_region_or_province", "error", top & (circ != "99")),
        Rule("constituency_missing", "error", ~top & (circ.isNull() | (circ == "99"))),
        Rule("full_code_too_long", "error", F.length("codigo_completo") > 13),
    ])
    fam = rule_counts(star["partidos_recode"], [
        Rule("bad_colour", "error", ~F.col("color").rlike(COLOUR_PATTERN)
             | ~F.col("color_pastel").rlike(COLOUR_PATTERN) | ~F.col("color_oscuro").rlike(COLOUR_PATTERN)),
        Rule("empty_family", "error", blank("partido_recode") | blank("agrupacion")),
        Rule("empty_bloc", "error", blank("bloque")),
    ])
    el = rule_counts(star["elecciones"], [Rule("empty_election_type", "error", blank("tipo_eleccion"))])
    sourced = star["elecciones_fuentes"].select(F.col("eleccion_id").alias("id")).distinct()
    unsourced = star["elecciones"].join(sourced, "id", "left_anti").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit("election_without_source").alias("rule"), F.lit("warning").alias("severity"), "violations")
    return terr.unionByName(fam).unionByName(el).unionByName(unsourced)


def summarize_incidents(auto: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    """Incident summary: per kind and overall, groups, elections and cases, kinds ranked by cases.

    ``auto`` is the incident detection output (rule, tipo_eleccion, anno,
    mes, n_casos, ...); ``manual`` holds incidents recorded by hand with the
    same columns and is appended as it is, without de-duplication. The
    overall row has ``rule`` null and rank 0.
    """
    cols = ["rule", "tipo_eleccion", "anno", "mes", "n_casos"]
    rows = auto.select(*cols)
    if manual is not None:
        rows = rows.unionByName(manual.select(*cols))
    summary = rows.rollup("rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("grupos"),
        F.count_distinct(F.struct("tipo_eleccion", "anno", "mes")).cast("bigint").alias("elecciones"),
        F.coalesce(F.sum("n_casos"), F.lit(0)).cast("bigint").alias("casos"),
        F.grouping("rule").alias("__total"))
    kinds = summary.where(F.col("__total") == 0)
    ranked = dense_rank_by_cases(kinds)
    total = summary.where(F.col("__total") == 1).select(
        F.lit(None).cast("string").alias("rule"), "grupos", "elecciones", "casos", F.lit(0).alias("rank"))
    return ranked.unionByName(total)


def dense_rank_by_cases(kinds: DataFrame) -> DataFrame:
    """Kinds numbered 1.. by cases (most first), then by name; there are only a few kinds."""
    from pyspark.sql import Window
    w = Window.orderBy(F.col("casos").desc(), F.col("rule"))
    return kinds.select("rule", "grupos", "elecciones", "casos", F.row_number().over(w).alias("rank"))


def all_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Detected incidents and those recorded by hand, appended as they are."""
    columns = ["rule", *N.ELECTION, "n_casos"]
    by_hand = read_table(spark, root, "curation_log").where("rule <> 'party_override'")
    return incident_detection(spark, root).select(*columns).unionByName(by_hand.select(*columns))


def incident_summary(spark: SparkSession, root: str) -> DataFrame:
    """Incidents per rule, ranked by cases, with a total over all rules."""
    is_total = F.col("rank") == 0
    return summarize_incidents(all_incidents(spark, root)).select(
        F.when(is_total, "total").otherwise(F.col("rule")).alias("rule"), F.col("grupos").alias("n_grupos"),
        F.col("elecciones").alias("n_elecciones"), F.col("casos").alias("n_casos"),
        F.when(~is_total, F.col("rank")).cast("bigint").alias("puesto"))


def write_incidents(spark: SparkSession, root: str, out: str) -> str:
    """Write the combined incident list that the summary counts."""
    return write_parquet_table(all_incidents(spark, root), out)
