"""Reading invoice CSV files of the three layouts and backend CSV exports.

Every file here is written by the test with made-up invoice lines.
"""

import os

from profitlens.sources.files import duplicate_files, profile_files, read_export
from profitlens.sources.invoices import ingest_invoices, read_invoice_files


def _write(folder, name, text, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(("﻿" if bom else "") + text)
    return path


def test_three_layouts_map_by_header_name(spark, workdir):
    colissimo = _write(workdir, "colissimo_2025_03.csv",
                       "Date;N° de colis;Destination;Poids kg;TOTAL HT\n"
                       "03/03/2025;6a1234567890fr ;FR 1;0,5;4,20\n"
                       "31/02/2025;6A0000000001FR;DE 2;1,0;\n", bom=True)
    chrono25 = _write(workdir, "chronopost_2025_04.csv",
                      "Poids (kg);Facture;Date;N° de colis;TOTAL HT;Service\n"
                      "2,5;F1;04/04/2025;XW123456789FR;1 234,50;CHRONO 13\n")
    chrono26 = _write(workdir, "chronopost_2026_01.csv",
                      "N° Facture;Date;N° de colis (N° objet);Poids (kg);TOTAL HT;Extra\n"
                      "F2;05/01/2026;XA000000001FR;0,2;-3,10;x\n")
    raw = read_invoice_files(spark, {"colissimo": [colissimo], "chronopost_2025": [chrono25],
                                     "chronopost_2026": [chrono26]})
    assert raw.count() == 4
    lines = {r["feed"]: r for r in ingest_invoices(raw).collect()}
    assert set(lines) == {"colissimo_2025_03.csv", "chronopost_2025_04.csv",
                          "chronopost_2026_01.csv"}
    c = lines["colissimo_2025_03.csv"]
    assert c["tracking_key"] == "6A1234567890FR" and c["country"] == "FR"
    assert c["carrier"] == "La Poste" and float(c["cost"]) == 4.2 and c["invoice_no"] is None
    k = lines["chronopost_2025_04.csv"]
    assert k["invoice_no"] == "F1" and float(k["cost"]) == 1234.5 and k["weight_kg"] == 2.5
    assert k["carrier"] == "INCONNU" and k["country"] is None
    n = lines["chronopost_2026_01.csv"]
    assert n["carrier"] == "Chronopost" and float(n["cost"]) == -3.1


def test_backend_export_binds_columns_by_name(spark, workdir):
    path = _write(workdir, "parcels.csv",
                  "weight,id,order_id,tracking_id,shipping_cost_eur,extra\n"
                  "1200,7,70,\"6A1,2\",3.5,z\n"
                  "heavy,8,,XW1,not a number,z\n", bom=True)
    rows = {r["id"]: r for r in read_export(spark, path, "parcels").collect()}
    assert rows[7]["weight"] == 1200 and rows[7]["tracking_id"] == "6A1,2"
    assert float(rows[7]["shipping_cost_eur"]) == 3.5 and rows[7]["duties_taxes_eur"] is None
    assert rows[8]["weight"] is None and rows[8]["shipping_cost_eur"] is None
    assert rows[8]["order_id"] is None


def test_profile_files(spark, workdir):
    _write(workdir, "a.csv", "Date;N° de colis;TOTAL HT\n01/01/2025;X1;1,0\n02/01/2025;X2;2,0\n",
           bom=True)
    _write(workdir, "b.csv", "id,order_id\n1,2\n")
    rows = {os.path.basename(r["file"]): r for r in
            profile_files(spark, [os.path.join(workdir, "a.csv"),
                                  os.path.join(workdir, "b.csv")]).collect()}
    assert rows["a.csv"]["delimiter"] == ";" and rows["a.csv"]["rows"] == 2
    assert rows["a.csv"]["columns"] == ["Date", "N° de colis", "TOTAL HT"]
    assert rows["b.csv"]["delimiter"] == "," and rows["b.csv"]["rows"] == 1
    assert rows["b.csv"]["size"] == len("id,order_id\n1,2\n")


def test_duplicate_files(spark, workdir):
    same = "Date;TOTAL HT\n01/01/2025;1,0\n"
    _write(workdir, "x.csv", same)
    _write(workdir, "x (copie).csv", same)
    _write(workdir, "y.csv", same + "02/01/2025;2,0\n")
    groups = duplicate_files(spark, workdir).collect()
    assert len(groups) == 1
    assert [os.path.basename(p) for p in groups[0]["paths"]] == ["x (copie).csv", "x.csv"]


def test_files_of_one_kind_may_order_their_columns_differently(spark, workdir):
    from profitlens.sources.files import read_export

    for name, text in (("a", "id,order_id,weight\n1,10,500\n"), ("b", "weight,id,order_id\n700,2,20\n")):
        with open(f"{workdir}/{name}.csv", "w") as f:
            f.write(text)
    rows = read_export(spark, [f"{workdir}/a.csv", f"{workdir}/b.csv"], "parcels").collect()
    assert sorted((r["id"], r["order_id"], r["weight"]) for r in rows) == [(1, 10, 500), (2, 20, 700)]
