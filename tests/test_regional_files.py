"""Text tables of five regions, each in its own layout; all figures are made up for the test."""

from __future__ import annotations

from escrutinio.plans.regional_files import load_regional_files, write_regional_files

FILES = {
    # Packed station codes; a summary of 1983 without stations, and one of 2011 beside its station; overseas voters are 000.
    "feed_aragon/participacion.csv": ("utf-8", """cod_elec,cod_provincia,cod_municipio,cod_mesa,electores_e,abstencion_e,validos_e,blancos_e,nulos_e
CA2011,22,22001,22 001 01 001 A,100,30,65,2,5
CA2011,22,22001,22 001 01 001 B,100,-9,60,2,5
CA2011,22,22000,22 000 09 001 A,10,5,5,0,0
"""),
    "feed_aragon/escala municipal.csv": ("utf-8", """cod_elec,cod_municipio,electores_m,abstencion_m,validos_m,blancos_m,nulos_m
CA2011,22001,999,999,999,9,9
CA1983,22001,50,10,38,1,2
"""),
    "feed_aragon/partido.csv": ("utf-8", """ano,municipio_codigo,cod_mesa,nombre_par,votos_e
2011,22001,22001010 01A,PAR,40
2011,22001,22001010 01B,PAR,20
2011,22000,22000090 01A,PAR,5
"""),
    # One long Latin-1 table without year; valid votes and abstention follow from the voters.
    "feed_castilla_leon/2015.csv": ("latin-1", """Código de mesa;Código municipio;Distrito;Sección;Primer avance;Segundo avance;Censo;Votantes;Blanco;Nulos;Partido;Nº votos
0500101001A;1;1;1;20;50;1.000;700;10;20;Ávila;400
0500101001A;1;1;1;20;50;1.000;700;10;20;PP;270
0599901001A;999;1;1;1;2;10;7;1;2;PP;4
"""),
    # Turnout and votes apart, Catalan headers.
    "feed_catalunya/Participació_2017.csv": ("utf-8", """Codi província;Codi municipi;Districte;Secció;Mesa;Cens;Vots en blanc;Vots nuls;Vots vàlids;Abstenció;Participació 13:00;Participació 18:00
8;08019;1;1;A;1.200;3;2;1.198;0;300;900
8;08998;1;1;A;7;0;0;7;0;0;0
"""),
    "feed_catalunya/Vots_2017.csv": ("utf-8", """Codi província;Codi municipi;Districte;Secció;Mesa;Nom candidatura;Sigles candidatura;Vots
8;08019;1;1;A;Esquerra;ERC;1.195
"""),
    # Municipality codes that hold the province, its first zero lost.
    "feed_valencia/datos 1999.csv": ("latin-1", """anyo,cod_municipio,distrito,seccion,mesa,censo,votants,blancos,nulos,candidato_siglas,candidato_desc,votos
1999,3014,1,2,U,80,90,1,5,UV,"Unió, Valenciana",84
1999,3014,1,2,U,80,90,1,5,UV
"""),
    # Three tables; no province; overseas voters have high codes.
    "feed_la_rioja/resumen.csv": ("utf-8", """anio_electoral;codigo_municipio;distrito;seccion;mesa;censo;votos_emitidos;votos_validos;votos_en_blanco;votos_nulos
2007;89;1;1;A;500;400;390;9;10
2007;201;1;1;A;5;4;4;0;0
"""),
    "feed_la_rioja/avances.csv": ("utf-8", """anio_electoral;codigo_municipio;distrito;seccion;mesa;numero_avance;votos_emitidos
2007;89;1;1;A;1;111
2007;89;1;1;A;2;222
"""),
    "feed_la_rioja/detalle.csv": ("utf-8", """anio_electoral;codigo_municipio;distrito;seccion;mesa;siglas_partido;denominacion_partido;votos
2007;89;1;1;A;PR;Partido Riojano;381
2007;201;1;1;A;PR;Partido Riojano;4
"""),
}


def landing(folder) -> str:
    for name, (encoding, text) in FILES.items():
        file = folder / name
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(text.encode(encoding))
    return str(folder)


def test_five_layouts_become_the_same_facts(spark, tmp_path):
    load = load_regional_files(spark, landing(tmp_path))
    measures = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos", "participacion_1", "participacion_2"]
    info = {(r["year"], r["codigo_ccaa"], r["codigo_provincia"]): tuple(r[m] for m in measures)
            for r in load.info.where("nivel = 'provincia'").collect()}
    assert info == {
        ("1983", "02", "22"): (50, 38, 10, 1, 2, None, None),
        ("2011", "02", "22"): (200, 125, 21, 4, 10, None, None),
        ("2015", "07", "05"): (1000, 680, 300, 10, 20, 20, 50),
        ("2017", "09", "08"): (1200, 1198, 0, 3, 2, 300, 900),
        ("1999", "10", "03"): (80, 85, None, 1, 5, None, None),  # more voters than electors
        ("2007", "17", "26"): (500, 390, 100, 9, 10, 111, 222)}
    sections = {(r["year"], r["codigo_municipio"], r["codigo_distrito"], r["codigo_seccion"])
                for r in load.info.where("nivel = 'seccion'").collect()}
    assert sections == {("2011", "001", "01", "0001"), ("2015", "001", "01", "0001"), ("2017", "019", "01", "0001"),
                        ("1999", "014", "01", "0002"), ("2007", "089", "01", "0001")}
    votes = {(r["year"], r["siglas"], r["denominacion"], r["votos"]) for r in load.votos.where("nivel = 'ccaa'").collect()}
    assert votes == {("2011", "par", "par", 60), ("2015", "ávila", "ávila", 400), ("2015", "pp", "pp", 270),
                     ("2017", "erc", "esquerra", 1195), ("1999", "uv", "unió, valenciana", 84), ("2007", "pr", "partido riojano", 381)}
    assert {(r["year"], r["codigo_ccaa"], r["censo_ine"]) for r in load.overseas.collect()} == {
        ("2011", "02", 10), ("2015", "07", 10), ("2017", "09", 7), ("2007", "17", 5)}
    assert [(r["line"], r["record"]) for r in load.broken.collect()] == [(3, "1999,3014,1,2,U,80,90,1,5,UV")]


def test_written_facts_read_back(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()
    out = write_regional_files(spark, landing(source), str(tmp_path / "out"))
    assert spark.read.parquet(f"{out}/votos").where("nivel = 'seccion'").count() == 6
    assert spark.read.parquet(f"{out}/files").count() == len(FILES)
