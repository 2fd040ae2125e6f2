"""Feed profiles: one plan for every feed, the differences as configuration.

Each results feed, national or regional, runs the same steps: clean, split
overseas voters from residents, roll residents up the territorial levels
and scrub abstention. Feeds differ in the layout their rows arrive in, in
how they mark overseas voters and in how strictly abstention is checked. A
``FeedProfile`` states those three things; ``run_feed`` runs the plan of the
profile's layout with the profile's rules.

Layouts with a reader here: ``stations`` (long station rows, one per party
label, turnout repeated), ``workbook`` (result workbooks as cells),
``pseudo_party`` (municipal tables with CENSO / ABSTEN rows), ``json``
(stored service responses), ``text_tables`` (regional text files, see
``regional_files``) and ``provisional`` (election-night files, see
``escrutinio.streaming``). Feeds delivered in other formats are converted
to one of these first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import pad_code
from ..operators.reshape import ABSTENTION_POLICIES, scrub_abstention
from ..operators.rollup import STANDARD_LEVELS, rollup_levels
from ..tables import read_table
from . import national as N
from . import regional as R

#: Region code of profiles that cover every region.
ALL_REGIONS = "99"
LAYOUTS = ("stations", "workbook", "pseudo_party", "json", "text_tables", "provisional")


@dataclass(frozen=True)
class OverseasRule:
    """How a feed marks its overseas voters; any matching condition marks a row.

    ``codes``: municipality codes; ``from_code``: municipality codes at or
    above this one; ``name``: the municipality name; ``label_contains``: a
    text inside the municipality name; ``district_section``: a (district,
    section) pair.
    """

    codes: tuple[str, ...] = ()
    from_code: str | None = None
    name: str | None = None
    label_contains: str | None = None
    district_section: tuple[str, str] | None = None

    def column(self, municipio_code: str = "codigo_municipio", municipio_name: str = "municipio",
               distrito: str = "codigo_distrito", seccion: str = "codigo_seccion",
               available: set[str] | None = None) -> Column:
        """A boolean column, false (never null) where no condition holds."""
        have = available if available is not None else {municipio_code, municipio_name, distrito, seccion}
        conds: list[Column] = []
        code = F.col(municipio_code)
        if self.codes and municipio_code in have:
            conds.append(code.isin(*self.codes))
        if self.from_code and municipio_code in have:
            conds.append(code.rlike(r"^[0-9]+$") & (code >= F.lit(self.from_code)))
        if self.name and municipio_name in have:
            conds.append(F.upper(F.trim(F.col(municipio_name))) == self.name.upper())
        if self.label_contains and municipio_name in have:
            conds.append(F.upper(F.col(municipio_name)).contains(self.label_contains.upper()))
        if self.district_section and distrito in have and seccion in have:
            d, s = self.district_section
            conds.append((F.col(distrito) == d) & (F.col(seccion).isin(s, s.rjust(4, "0"))))
        if not conds:
            return F.lit(False)
        any_hit = conds[0]
        for c in conds[1:]:
            any_hit = any_hit | c
        return F.coalesce(any_hit, F.lit(False))


@dataclass(frozen=True)
class FeedProfile:
    """Configuration of one feed: its layout, overseas rule and abstention policy."""

    name: str
    region: str
    layout: str
    overseas: OverseasRule = field(default_factory=OverseasRule)
    abstention: str = "negative"

    def __post_init__(self):
        if self.layout not in LAYOUTS:
            raise ValueError(f"unknown layout {self.layout!r}")
        if self.abstention not in ABSTENTION_POLICIES:
            raise ValueError(f"unknown abstention policy {self.abstention!r}")


# The 21 delivered feeds: region code ('99' for national feeds), layout,
# overseas-voter rule and abstention policy of each.
PROFILES = {p.name: p for p in [
    FeedProfile("feed_congress", "99", "stations", OverseasRule(name="CERA"), "negative"),
    FeedProfile("feed_municipal", "99", "stations", OverseasRule(name="CERA"), "negative"),
    FeedProfile("feed_european", "99", "stations", OverseasRule(name="CERA"), "negative"),
    FeedProfile("feed_andalucia", "01", "json", OverseasRule(codes=("901",)), "negative"),
    FeedProfile("feed_aragon", "02", "text_tables", OverseasRule(codes=("000",)), "strict"),
    FeedProfile("feed_asturias", "03", "workbook", OverseasRule(codes=("991", "992", "993")), "strict"),
    FeedProfile("feed_baleares", "04", "workbook", OverseasRule(), "negative"),
    FeedProfile("feed_canarias", "05", "workbook", OverseasRule(from_code="990"), "clamp"),
    FeedProfile("feed_cantabria", "06", "workbook", OverseasRule(codes=("999",)), "strict"),
    FeedProfile("feed_castilla_leon", "07", "text_tables", OverseasRule(codes=("999",)), "negative"),
    FeedProfile("feed_castilla_mancha", "08", "pseudo_party", OverseasRule(codes=("999",)), "strict"),
    FeedProfile("feed_catalunya", "09", "text_tables", OverseasRule(codes=("998",)), "none"),
    FeedProfile("feed_valencia", "10", "text_tables", OverseasRule(codes=("990",)), "negative"),
    FeedProfile("feed_extremadura", "11", "workbook", OverseasRule(codes=("999",)), "strict"),
    FeedProfile("feed_galicia", "12", "workbook", OverseasRule(from_code="900"), "none"),
    FeedProfile("feed_madrid", "13", "workbook", OverseasRule(codes=("990", "999")), "negative"),
    FeedProfile("feed_murcia", "14", "workbook", OverseasRule(label_contains="C.E.R.A"), "strict"),
    FeedProfile("feed_navarra", "15", "workbook", OverseasRule(codes=("899", "990", "999")), "strict"),
    FeedProfile("feed_pais_vasco", "16", "workbook", OverseasRule(codes=("999",)), "strict"),
    FeedProfile("feed_la_rioja", "17", "text_tables",
                OverseasRule(from_code="200", district_section=("99", "999")), "strict"),
    FeedProfile("feed_provisional", "99", "provisional", OverseasRule(), "none"),
]}


@dataclass
class FeedOutput:
    """Turnout facts (``info``) and vote facts (``votos``) of one feed run."""

    info: DataFrame
    votos: DataFrame


def _turnout(stations: DataFrame, by: list[str], profile: FeedProfile, levels) -> DataFrame:
    """Resident station turnout rolled up, abstention scrubbed by the profile's policy.

    ``clamp`` floors each station's abstention before the roll-up and then
    nulls negative sums; the other policies act on the rolled-up rows.
    """
    measures = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos"]
    res = stations.where(~F.col("overseas"))
    if profile.abstention == "clamp":
        res = scrub_abstention(res, "clamp")
    facts = rollup_levels(res, by, measures, levels=levels)
    return scrub_abstention(facts, "negative" if profile.abstention == "clamp" else profile.abstention)


def station_feed(rows: DataFrame, profile: FeedProfile, levels=STANDARD_LEVELS) -> FeedOutput:
    """Long station rows (cleaned as in the national feed) to turnout and vote facts.

    The profile's overseas rule replaces the national CERA rule; overseas
    stations stay out of the resident roll-up.
    """
    marked = rows.withColumn("overseas", profile.overseas.column(available=set(rows.columns)))
    stations = N.station_figures(marked)
    info = _turnout(stations, N.ELECTION, profile, levels)
    votes = N.station_votes(marked)
    votos = rollup_levels(votes.where(~F.col("overseas")), N.ELECTION + N.LABELS, ["votos"], levels=levels)
    return FeedOutput(info, votos)


def _of_region(rows: DataFrame, profile: FeedProfile) -> DataFrame:
    """Rows of the profile's region; a profile for all regions keeps every row."""
    return rows if profile.region == ALL_REGIONS else rows.where(F.col("codigo_ccaa") == profile.region)


def workbook_feed(data_cells: DataFrame, profile: FeedProfile) -> FeedOutput:
    """Workbook cells to turnout and vote facts under the profile's rules."""
    st = R.station_records(data_cells)
    st = st.select(
        "year", R.region_of_province(F.col("codigo_provincia")).alias("codigo_ccaa"),
        "codigo_provincia", "codigo_municipio", pad_code("codigo_distrito", 2).alias("codigo_distrito"),
        "codigo_seccion", F.col("censo").alias("censo_ine"), F.col("votos").alias("votos_validos"),
        (F.col("censo") - F.col("votos") - F.col("nulos")).alias("abstenciones"),
        F.col("blancos").alias("votos_blancos"), F.col("nulos").alias("votos_nulos"))
    st = _of_region(st, profile).withColumn("overseas", profile.overseas.column(available=set(st.columns)))
    if profile.abstention == "clamp":
        info = _turnout(st, ["year"], profile, R.WORKBOOK_LEVELS)
    else:
        # Abstention is derived from the summed measures, as the workbooks give no abstention column.
        info = rollup_levels(st.where(~F.col("overseas")), ["year"],
                             ["censo_ine", "votos_validos", "votos_blancos", "votos_nulos"],
                             levels=R.WORKBOOK_LEVELS)
        info = info.withColumn("abstenciones", F.col("censo_ine") - F.col("votos_validos") - F.col("votos_nulos"))
        info = scrub_abstention(info, profile.abstention)
    info = info.select("year", "nivel", "codigo_ccaa", "codigo_provincia", "codigo_municipio", "codigo_distrito",
                       "codigo_seccion", "censo_ine", "votos_validos", "abstenciones", "votos_blancos",
                       "votos_nulos")
    votes = R.unpivot_parties(data_cells).select(
        "year", R.region_of_province(F.col("codigo_provincia")).alias("codigo_ccaa"),
        "codigo_provincia", "codigo_municipio", pad_code("codigo_distrito", 2).alias("codigo_distrito"),
        "codigo_seccion", "siglas", "votos")
    votes = _of_region(votes, profile).where(~profile.overseas.column(available=set(votes.columns)))
    votos = rollup_levels(votes, ["year", "siglas"], ["votos"], levels=R.WORKBOOK_LEVELS)
    return FeedOutput(info, votos)


def run_feed(spark: SparkSession, root: str, profile: FeedProfile | str) -> FeedOutput:
    """Run one feed's plan over the tables under ``root``.

    ``stations`` reads ``station_results``, ``workbook`` reads
    ``sheet_cells``, ``pseudo_party`` reads ``municipal_counts`` and
    ``json`` reads ``api_responses``. Text tables come from a landing area
    (``regional_files.load_regional_files``), not from here. The provisional feed is a stream
    (``escrutinio.streaming.provisional``) and is not run here.
    """
    p = PROFILES[profile] if isinstance(profile, str) else profile
    if p.layout == "stations":
        rows = N.clean_station_rows(N.read_station_feed(spark, root))
        return station_feed(_of_region(rows, p), p)
    if p.layout == "workbook":
        return workbook_feed(R.promote_header(R.read_cells(spark, root)), p)
    if p.layout == "pseudo_party":
        rows = R.clean_municipal_counts(read_table(spark, root, "municipal_counts"))
        rows = rows.where(~p.overseas.column(available=set(rows.columns)))
        info = scrub_abstention(R.pseudo_party_turnout(rows), p.abstention)
        return FeedOutput(info, R.pseudo_party_votes(rows))
    if p.layout == "json":
        usable = R.usable_responses(read_table(spark, root, "api_responses"))
        return FeedOutput(R.json_turnout(usable), R.json_votes(usable))
    if p.layout == "text_tables":
        raise ValueError(f"feed {p.name} arrives as text tables; load it with escrutinio.plans.regional_files")
    raise ValueError(f"feed {p.name} is a stream; run it with escrutinio.streaming.provisional")
