"""Regional feeds: result workbooks, municipal pseudo-party tables, stored JSON responses.

Workbooks arrive as one row per non-empty cell (file, sheet, row, column,
text). Header rows are found per sheet, named columns are joined back to
their cells and data rows are pivoted into station records, all with
relational steps keyed by (file, sheet): no sheet is handled whole by one
Python function.

Municipal pseudo-party tables carry the electorate and abstention as the
fake parties CENSO and ABSTEN; a conditional aggregate turns them into
turnout measures. JSON responses are parsed against a fixed schema;
unparseable bodies and error responses are skipped and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType)

from ..functions.codes import pad_code, split_packed_municipality
from ..functions.numbers import parse_int, parse_locale_number, truncate_to_long
from ..functions.text import collapse_blanks, split_party_label
from ..operators.quality import Rule, raise_on_errors, rule_counts
from ..operators.rollup import MUNICIPIO, PROVINCIA, SECCION, Level, rollup_levels
from ..tables import read_table

CELL_KEY = ["file_path", "sheet"]
HEADER_ROW = 4
SECOND_HEADER_ROW = 5
# Positions of the station columns of a result sheet, in the order they are delivered.
STATION_COLUMNS = {1: "year", 2: "codigo_provincia", 3: "codigo_municipio", 4: "codigo_distrito",
                   5: "codigo_seccion", 6: "codigo_mesa", 7: "censo", 8: "votos", 9: "blancos", 10: "nulos"}
# Name of the last turnout column; party columns follow it.
LAST_MEASURE_COLUMN = "Nulos"

# INE region of each province (province code -> region code).
PROVINCE_REGION = {
    "04": "01", "11": "01", "14": "01", "18": "01", "21": "01", "23": "01", "29": "01", "41": "01",
    "22": "02", "44": "02", "50": "02", "33": "03", "07": "04", "35": "05", "38": "05", "39": "06",
    "05": "07", "09": "07", "24": "07", "34": "07", "37": "07", "40": "07", "42": "07", "47": "07", "49": "07",
    "02": "08", "13": "08", "16": "08", "19": "08", "45": "08",
    "08": "09", "17": "09", "25": "09", "43": "09", "03": "10", "12": "10", "46": "10",
    "06": "11", "10": "11", "15": "12", "27": "12", "32": "12", "36": "12", "28": "13", "30": "14",
    "31": "15", "01": "16", "20": "16", "48": "16", "26": "17", "51": "18", "52": "19",
}


def _map_lookup(mapping: dict[str, str], c) -> F.Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def region_of_province(c) -> F.Column:
    return _map_lookup(PROVINCE_REGION, c)


# ------------------------------------------------------------- workbooks

def read_cells(spark: SparkSession, root: str) -> DataFrame:
    """Workbook cells with exact repeats removed."""
    return read_table(spark, root, "sheet_cells").dropDuplicates(
        ["file_path", "sheet", "row_no", "col_no", "value"])


def header_names(cells: DataFrame) -> DataFrame:
    """Column names per sheet: (file_path, sheet, col_no, column_name, is_pct, header_end, top).

    Row 4 holds the header. When row 5 has no cell in column 1 it is a second
    header row; a name then joins the row-4 text (carried right over empty
    cells) and the row-5 text with ``_``.
    """
    heads = cells.where(F.col("row_no").isin(HEADER_ROW, SECOND_HEADER_ROW))
    two_row = (cells.where(F.col("row_no") == SECOND_HEADER_ROW).groupBy(*CELL_KEY)
               .agg(F.bool_or(F.col("col_no") == 1).alias("has_col1"))
               .select(*CELL_KEY, (~F.col("has_col1")).alias("two_rows")))
    top = heads.where(F.col("row_no") == HEADER_ROW).select(
        *CELL_KEY, "col_no", collapse_blanks("value").alias("top"))
    sub = heads.where(F.col("row_no") == SECOND_HEADER_ROW).select(
        *CELL_KEY, "col_no", collapse_blanks("value").alias("sub"))
    cols = top.join(sub, CELL_KEY + ["col_no"], "full").join(two_row, CELL_KEY, "left")
    cols = cols.withColumn("two_rows", F.coalesce("two_rows", F.lit(False)))
    w = Window.partitionBy(*CELL_KEY).orderBy("col_no").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.last(F.when(F.trim("top") != "", F.col("top")), ignorenulls=True).over(w)
    named = cols.withColumn("top_carried", F.when(F.col("two_rows"), carried).otherwise(F.col("top")))
    name = F.when(F.col("two_rows"), collapse_blanks(F.concat_ws("_", "top_carried", "sub"))).otherwise(
        F.col("top"))
    return named.select(
        *CELL_KEY, "col_no", name.alias("column_name"),
        F.col("top_carried").alias("party_label"),
        F.coalesce(F.col("two_rows") & (F.trim("sub") == "%"), F.lit(False)).alias("is_pct"),
        F.when(F.col("two_rows"), F.lit(SECOND_HEADER_ROW)).otherwise(F.lit(HEADER_ROW)).alias("header_end"),
    ).where(F.col("column_name").isNotNull() & (F.col("column_name") != ""))


def data_extent(cells: DataFrame, names: DataFrame) -> DataFrame:
    """Per sheet: last header row, first TOTAL row (if any) and the title."""
    ends = names.groupBy(*CELL_KEY).agg(F.max("header_end").alias("header_end"))
    totals = cells.join(ends, CELL_KEY).where(
        (F.col("row_no") > F.col("header_end")) & (F.upper(F.trim("value")) == "TOTAL")).groupBy(
        *CELL_KEY).agg(F.min("row_no").alias("total_row"))
    titles = cells.where((F.col("row_no") == 1) & (F.col("col_no") == 1)).groupBy(*CELL_KEY).agg(
        F.first(F.trim("value")).alias("title"))
    return ends.join(totals, CELL_KEY, "left").join(titles, CELL_KEY, "left")


def promote_header(cells: DataFrame) -> DataFrame:
    """Data cells with their column names: one row per data row and named column."""
    names = header_names(cells)
    extent = data_extent(cells, names)
    body = cells.join(extent, CELL_KEY).where(
        (F.col("row_no") > F.col("header_end"))
        & (F.col("total_row").isNull() | (F.col("row_no") < F.col("total_row"))))
    joined = body.join(names.drop("header_end"), CELL_KEY + ["col_no"], "inner").where(~F.col("is_pct"))
    return joined.select(*CELL_KEY, "row_no", "col_no", "column_name", "party_label", "value", "title")


def workbook_header_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Workbook cells turned into named-column data cells."""
    return promote_header(read_cells(spark, root)).select(
        "file_path", "sheet", "row_no", "column_name", "value", "title")


def locale_number_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every workbook cell with its value read as a locale number."""
    cells = read_table(spark, root, "sheet_cells")
    number = parse_locale_number("value")
    return cells.select("file_path", "sheet", "row_no", "col_no", "value",
                        number.alias("number"), truncate_to_long(number).alias("as_integer"))


def station_records(data_cells: DataFrame) -> DataFrame:
    """One record per data row with the station fields and measures pivoted out."""
    fields = [F.max(F.when(F.col("col_no") == pos, F.col("value"))).alias(name)
              for pos, name in STATION_COLUMNS.items()]
    rec = data_cells.groupBy(*CELL_KEY, "row_no").agg(*fields)
    return rec.select(
        *CELL_KEY, "row_no", F.trim("year").alias("year"),
        pad_code("codigo_provincia", 2).alias("codigo_provincia"),
        pad_code("codigo_municipio", 3).alias("codigo_municipio"),
        F.trim("codigo_distrito").alias("codigo_distrito"),
        pad_code("codigo_seccion", 4).alias("codigo_seccion"),
        F.trim("codigo_mesa").alias("codigo_mesa"),
        *[truncate_to_long(parse_locale_number(m)).alias(m) for m in ("censo", "votos", "blancos", "nulos")])


def party_cells(data_cells: DataFrame) -> DataFrame:
    """Cells of the party columns (those after the spoiled-ballot column)."""
    last = data_cells.where(F.col("column_name") == LAST_MEASURE_COLUMN).groupBy(*CELL_KEY).agg(
        F.min("col_no").alias("last_measure_col"))
    parties = data_cells.join(last, CELL_KEY).where(F.col("col_no") > F.col("last_measure_col"))
    return parties.select(*CELL_KEY, "row_no", F.trim("party_label").alias("siglas"),
                          truncate_to_long(parse_locale_number("value")).alias("votos"))


def unpivot_parties(data_cells: DataFrame) -> DataFrame:
    """One row per station and party column of the result sheets."""
    stations = station_records(data_cells).drop("censo", "votos", "blancos", "nulos")
    return party_cells(data_cells).join(stations, CELL_KEY + ["row_no"]).select(
        "file_path", "year", "codigo_provincia", "codigo_municipio", "codigo_distrito",
        "codigo_seccion", "codigo_mesa", "siglas", "votos")


def workbook_unpivot_parties(spark: SparkSession, root: str) -> DataFrame:
    """Per-party columns of regional result sheets as one row per station and party."""
    return unpivot_parties(promote_header(read_cells(spark, root)))


WORKBOOK_SECCION = Level("seccion", ("codigo_ccaa", "codigo_provincia", "codigo_municipio",
                                     "codigo_distrito", "codigo_seccion"))
WORKBOOK_LEVELS = (WORKBOOK_SECCION, MUNICIPIO, PROVINCIA)


def strict_abstention(df: DataFrame) -> DataFrame:
    """Abstention from summed measures, nulled when negative or inconsistent."""
    abst = F.col("censo_ine") - F.col("votos_validos") - F.col("votos_nulos")
    bad = ((abst < 0) | ((abst + F.col("votos_validos")) > F.col("censo_ine"))
           | (F.col("votos_validos").isNotNull() & F.col("censo_ine").isNull()))
    return df.withColumn("abstenciones", F.when(~F.coalesce(bad, F.lit(False)), abst))


def workbook_turnout(data_cells: DataFrame) -> DataFrame:
    """Station turnout of the workbooks rolled to section, municipality and province."""
    st = station_records(data_cells)
    st = st.select(
        "year", region_of_province(F.col("codigo_provincia")).alias("codigo_ccaa"),
        "codigo_provincia", "codigo_municipio", pad_code("codigo_distrito", 2).alias("codigo_distrito"),
        "codigo_seccion", F.col("censo").alias("censo_ine"), F.col("votos").alias("votos_validos"),
        F.col("blancos").alias("votos_blancos"), F.col("nulos").alias("votos_nulos"))
    facts = rollup_levels(st, ["year"], ["censo_ine", "votos_validos", "votos_blancos", "votos_nulos"],
                          levels=WORKBOOK_LEVELS)
    return strict_abstention(facts).select(
        "year", "nivel", "codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito",
        "codigo_seccion", "censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos")


def workbook_votes(data_cells: DataFrame) -> DataFrame:
    """Party votes of the workbooks rolled to section, municipality and province."""
    votes = unpivot_parties(data_cells).select(
        "year", region_of_province(F.col("codigo_provincia")).alias("codigo_ccaa"),
        "codigo_provincia", "codigo_municipio", pad_code("codigo_distrito", 2).alias("codigo_distrito"),
        "codigo_seccion", "siglas", "votos")
    return rollup_levels(votes, ["year", "siglas"], ["votos"], levels=WORKBOOK_LEVELS)


def run_regional_workbook_feed(spark: SparkSession, root: str) -> DataFrame:
    """Regional workbooks to turnout per section, municipality and province."""
    return workbook_turnout(promote_header(read_cells(spark, root)))


def write_regional_workbook_feed(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Run the workbook feed, check it and write turnout and votes partitioned by election year."""
    data = promote_header(read_cells(spark, root))
    info = workbook_turnout(data)
    votos = workbook_votes(data)
    checks = rule_counts(info, [
        Rule("negative_measure", "error", (F.col("censo_ine") < 0) | (F.col("votos_validos") < 0)
             | (F.col("votos_blancos") < 0) | (F.col("votos_nulos") < 0)),
        Rule("blank_over_valid", "error", F.col("votos_blancos") > F.col("votos_validos"))]).unionByName(
        rule_counts(votos, [Rule("negative_votes", "error", F.col("votos") < 0),
                            Rule("null_label", "error", F.col("siglas").isNull())]))
    raise_on_errors(checks, "workbook feed checks")
    paths = {"info": f"{out}/info", "votos": f"{out}/votos"}
    info.write.mode("overwrite").partitionBy("year").parquet(paths["info"])
    votos.write.mode("overwrite").partitionBy("year").parquet(paths["votos"])
    return paths


# ------------------------------------------------------ pseudo-party tables

MEASURE_LABELS = ("CENSO", "ABSTEN")


def clean_municipal_counts(raw: DataFrame) -> DataFrame:
    """Municipal rows: code split, label trimmed, counts parsed, exact repeats removed."""
    prov, muni = split_packed_municipality(F.col("codigo_ine"))
    return raw.dropDuplicates().select(
        "ano", prov.alias("codigo_provincia"), muni.alias("codigo_municipio"),
        F.trim("partido").alias("partido"), parse_int("votos").alias("votos"))


def split_ine_code(spark: SparkSession, root: str) -> DataFrame:
    """Packed municipality codes split into province and municipality."""
    codes = read_table(spark, root, "municipal_counts").select("codigo_ine").distinct()
    prov, muni = split_packed_municipality(F.col("codigo_ine"))
    return codes.select("codigo_ine", prov.alias("codigo_provincia"), muni.alias("codigo_municipio"))


def pseudo_party_turnout(rows: DataFrame) -> DataFrame:
    """Turnout per year and municipality from the CENSO / ABSTEN pseudo-party rows."""
    label = F.upper(F.col("partido"))
    is_party = ~label.isin(*MEASURE_LABELS)
    agg = rows.groupBy("ano", "codigo_provincia", "codigo_municipio").agg(
        F.sum(F.when(label == "CENSO", F.col("votos"))).alias("censo_ine"),
        F.sum(F.when(is_party, F.col("votos"))).alias("votos_validos"),
        F.sum(F.when(label == "ABSTEN", F.col("votos"))).alias("absten"),
        F.count_if(label == "ABSTEN").alias("n_absten"))
    abst = F.when(F.col("n_absten") > 0, F.col("absten")).otherwise(
        F.col("censo_ine") - F.col("votos_validos"))
    return agg.select(
        "ano", "codigo_provincia", "codigo_municipio",
        F.col("censo_ine").cast("bigint"), F.col("votos_validos").cast("bigint"),
        F.when(F.col("censo_ine").isNotNull(), abst).cast("bigint").alias("abstenciones"),
        F.lit(None).cast("bigint").alias("votos_blancos"), F.lit(None).cast("bigint").alias("votos_nulos"))


def pseudo_party_measures(spark: SparkSession, root: str) -> DataFrame:
    """Turnout measures per municipality and year from pseudo-party rows."""
    return pseudo_party_turnout(clean_municipal_counts(read_table(spark, root, "municipal_counts")))


TURNOUT_MEASURES = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos"]


def rollup_keep_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Municipal pseudo-party measures summed to provinces; all-unknown stays null."""
    muni = pseudo_party_measures(spark, root)
    return muni.groupBy("ano", "codigo_provincia").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in TURNOUT_MEASURES])


def pseudo_party_votes(rows: DataFrame) -> DataFrame:
    """Party votes per year at municipality and province level (labels upper-cased)."""
    parties = rows.where(~F.upper("partido").isin(*MEASURE_LABELS)).select(
        "ano", "codigo_provincia", "codigo_municipio", F.upper("partido").alias("siglas"), "votos")
    levels = (Level("municipio", ("codigo_provincia", "codigo_municipio")),
              Level("provincia", ("codigo_provincia",)))
    out = rollup_levels(parties, ["ano", "siglas"], ["votos"], levels=levels,
                        codes=("codigo_provincia", "codigo_municipio"), null_as_zero=False)
    return out.select("ano", "nivel", "codigo_provincia", "codigo_municipio", "siglas", "votos")


def run_pseudo_party_feed(spark: SparkSession, root: str) -> DataFrame:
    """Municipal pseudo-party rows to party votes per municipality and province."""
    return pseudo_party_votes(clean_municipal_counts(read_table(spark, root, "municipal_counts")))


def write_pseudo_party_feed(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Run the pseudo-party feed; write votes and turnout per level, after the rule checks."""
    rows = clean_municipal_counts(read_table(spark, root, "municipal_counts"))
    votes = pseudo_party_votes(rows)
    muni = pseudo_party_turnout(rows)
    prov = muni.groupBy("ano", "codigo_provincia").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in TURNOUT_MEASURES])
    raise_on_errors(rule_counts(votes, [Rule("negative_votes", "error", F.col("votos") < 0)]),
                    "pseudo-party votes")
    paths = {"votos": f"{out}/votos", "info_municipio": f"{out}/info_municipio",
             "info_provincia": f"{out}/info_provincia"}
    votes.write.mode("overwrite").partitionBy("ano").parquet(paths["votos"])
    muni.write.mode("overwrite").partitionBy("ano").parquet(paths["info_municipio"])
    prov.write.mode("overwrite").partitionBy("ano").parquet(paths["info_provincia"])
    return paths


# --------------------------------------------------------- JSON responses

_KEYED = StructType([StructField("clave", StringType()), StructField("valor", StringType())])
RESULT_SCHEMA = StructType([
    StructField("idescrutinio", StructType([
        StructField("eleccion", _KEYED), StructField("provincia", _KEYED), StructField("municipio", _KEYED)])),
    StructField("censo", LongType()), StructField("votantes", LongType()),
    StructField("blancos", LongType()), StructField("nulos", LongType()),
    StructField("votos", ArrayType(StructType([
        StructField("conjunto", StringType()), StructField("numvotos", LongType())]))),
])


def usable_responses(responses: DataFrame) -> DataFrame:
    """Parsed 200 responses; per URL the latest usable fetch wins."""
    ok = responses.where(F.col("http_status") == 200).select(
        "response_id", "url", "fetched_at",
        F.when(F.try_parse_json("body").isNotNull(),
               F.from_json("body", RESULT_SCHEMA)).alias("r"))
    ok = ok.where(F.col("r").isNotNull() & F.col("r.idescrutinio").isNotNull())
    latest = ok.groupBy("url").agg(F.max_by(F.struct("r", "response_id"),
                                            F.struct("fetched_at", "response_id")).alias("x"))
    return latest.select("url", F.col("x.r").alias("r"))


def response_counts(responses: DataFrame) -> DataFrame:
    """How many responses were usable and how many were skipped (error or unparseable)."""
    parsed = F.when(F.try_parse_json("body").isNotNull(), F.from_json("body", RESULT_SCHEMA))
    usable = (F.col("http_status") == 200) & parsed.isNotNull() & parsed["idescrutinio"].isNotNull()
    return responses.agg(F.count_if(usable).alias("usable"), F.count_if(~usable).alias("skipped"))


def flatten_results(usable: DataFrame) -> DataFrame:
    """One row per usable response and party element."""
    r = F.col("r")
    return usable.select(
        "url",
        r["idescrutinio"]["eleccion"]["clave"].alias("eleccion_clave"),
        r["idescrutinio"]["provincia"]["clave"].alias("provincia_clave"),
        r["idescrutinio"]["municipio"]["clave"].alias("municipio_clave"),
        r["censo"].alias("censo"), r["votantes"].alias("votantes"),
        r["blancos"].alias("blancos"), r["nulos"].alias("nulos"),
        F.explode(r["votos"]).alias("v")).select(
        "url", "eleccion_clave", "provincia_clave", "municipio_clave", "censo", "votantes", "blancos",
        "nulos", F.col("v.conjunto").alias("conjunto"), F.col("v.numvotos").alias("numvotos"))


def json_results_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Stored JSON responses as one row per municipality and party."""
    return flatten_results(usable_responses(read_table(spark, root, "api_responses")))


def split_party_label_query(spark: SparkSession, root: str) -> DataFrame:
    """Distinct combined party labels split into acronym and name."""
    labels = json_results_flatten(spark, root).select("conjunto").distinct()
    siglas, name = split_party_label(F.col("conjunto"))
    return labels.select("conjunto", siglas.alias("siglas"), name.alias("denominacion"))


OVERSEAS_MUNICIPALITY = "901"
JSON_REGION = "01"


def json_turnout(usable: DataFrame) -> DataFrame:
    """Resident turnout per municipality, province and region from the responses.

    Provinces sum all their municipalities and subtract the overseas
    pseudo-municipality; the region sums the provinces. Only territories
    with vote rows are kept.
    """
    r = F.col("r")
    munis = usable.select(
        r["idescrutinio"]["eleccion"]["clave"].alias("eleccion_clave"),
        r["idescrutinio"]["provincia"]["clave"].alias("codigo_provincia"),
        r["idescrutinio"]["municipio"]["clave"].alias("codigo_municipio"),
        r["censo"].alias("censo_ine"), (r["votantes"] - r["nulos"]).alias("votos_validos"),
        r["blancos"].alias("votos_blancos"), r["nulos"].alias("votos_nulos"),
        (r["censo"] - r["votantes"]).alias("abstenciones"),
        (F.coalesce(F.size(r["votos"]), F.lit(0)) > 0).alias("has_votes"))
    overseas = F.coalesce(F.col("codigo_municipio") == OVERSEAS_MUNICIPALITY, F.lit(False))
    m = TURNOUT_MEASURES
    prov = munis.groupBy("eleccion_clave", "codigo_provincia").agg(
        *[F.sum(c).alias(c) for c in m],
        *[F.sum(F.when(overseas, F.col(c))).alias(f"o_{c}") for c in m],
        F.bool_or(F.col("has_votes")).alias("has_votes"))
    prov = prov.select("eleccion_clave", "codigo_provincia",
                       *[(F.col(c) - F.coalesce(F.col(f"o_{c}"), F.lit(0))).alias(c) for c in m],
                       "has_votes")
    region = prov.groupBy("eleccion_clave").agg(*[F.sum(c).alias(c) for c in m],
                                                F.bool_or("has_votes").alias("has_votes"))
    out = (munis.where(~overseas).select("eleccion_clave", F.lit("municipio").alias("nivel"),
                                         "codigo_provincia", "codigo_municipio", *m, "has_votes")
           .unionByName(prov.select("eleccion_clave", F.lit("provincia").alias("nivel"), "codigo_provincia",
                                    F.lit("999").alias("codigo_municipio"), *m, "has_votes"))
           .unionByName(region.select("eleccion_clave", F.lit("ccaa").alias("nivel"),
                                      F.lit("99").alias("codigo_provincia"), F.lit("999").alias("codigo_municipio"),
                                      *m, "has_votes")))
    out = out.where(F.col("has_votes"))
    return out.select("eleccion_clave", "nivel", "codigo_provincia", "codigo_municipio",
                      *[F.col(c).cast("bigint").alias(c) for c in ("censo_ine", "votos_validos")],
                      F.when(F.col("abstenciones") >= 0, F.col("abstenciones")).cast("bigint").alias("abstenciones"),
                      F.col("votos_blancos").cast("bigint"), F.col("votos_nulos").cast("bigint"))


def json_votes(usable: DataFrame) -> DataFrame:
    """Party votes per municipality, province and region, overseas votes subtracted by acronym."""
    flat = flatten_results(usable)
    siglas, name = split_party_label(F.col("conjunto"))
    v = flat.select(F.col("eleccion_clave"), F.col("provincia_clave").alias("codigo_provincia"),
                    F.col("municipio_clave").alias("codigo_municipio"), siglas.alias("siglas"),
                    name.alias("denominacion"), F.col("numvotos").alias("votos"))
    overseas = F.coalesce(F.col("codigo_municipio") == OVERSEAS_MUNICIPALITY, F.lit(False))
    per_prov = v.groupBy("eleccion_clave", "codigo_provincia", "siglas").agg(
        F.sum("votos").alias("all_votes"), F.sum(F.when(overseas, F.col("votos"))).alias("o_votes"),
        F.min("denominacion").alias("denominacion"))
    prov = per_prov.select("eleccion_clave", F.lit("provincia").alias("nivel"), "codigo_provincia",
                           F.lit("999").alias("codigo_municipio"), "siglas", "denominacion",
                           (F.col("all_votes") - F.coalesce("o_votes", F.lit(0))).cast("bigint").alias("votos"))
    muni = v.where(~overseas).select("eleccion_clave", F.lit("municipio").alias("nivel"), "codigo_provincia",
                                     "codigo_municipio", "siglas", "denominacion",
                                     F.col("votos").cast("bigint"))
    region = prov.groupBy("eleccion_clave", "siglas", "denominacion").agg(F.sum("votos").alias("votos")).select(
        "eleccion_clave", F.lit("ccaa").alias("nivel"), F.lit("99").alias("codigo_provincia"),
        F.lit("999").alias("codigo_municipio"), "siglas", "denominacion", "votos")
    return muni.unionByName(prov).unionByName(region)


def run_json_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stored responses to resident turnout per municipality, province and region."""
    return json_turnout(usable_responses(read_table(spark, root, "api_responses")))


def write_json_feed(spark: SparkSession, root: str, out: str) -> dict:
    """Run the JSON feed, writing turnout, votes and the parse counts."""
    responses = read_table(spark, root, "api_responses")
    usable = usable_responses(responses)
    counts = response_counts(responses).first().asDict()
    paths = {"info": f"{out}/info", "votos": f"{out}/votos"}
    json_turnout(usable).write.mode("overwrite").partitionBy("eleccion_clave").parquet(paths["info"])
    json_votes(usable).write.mode("overwrite").partitionBy("eleccion_clave").parquet(paths["votos"])
    return {"paths": paths, "responses": counts}
