"""Eleven synthetic listing records whose cleaned values can be calculated by hand."""

import csv

from immolake.schema import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)

CSV = f"""{HEADER}
L01,,Appartement centre,Casablanca,Maarif,Appartement,vente,800000,80,2,1,2,2010
L02,2024-01-15,Appartement neuf, CASA ,Anfa,appartement,VENTE,1200000,150,3,2,3,2005
L02,2024-01-15,Appartement neuf, CASA ,Anfa,appartement,VENTE,1200000,150,3,2,3,2005
L03,inconnue,Bel appartement,Grand Casa,,,vente,1000000,100,,,,
L04,2024-02-10,Studio,Fès,,appartement,location,3000,12,1,1,1,2031
L05,2024-02-20,Appartement calme,FES,,appartement,location,8000,90,2,0,1,2000
L06,2024-04-05,Appartement,Fès,,appartement,,500000,70,2,1,1,2000
L07,,Petit appartement,Fès,,appartement,,2000,20,1,1,0,1995
L08,2025-01-10,Duplex dans villa,Rabat,Souissi,,,9000000,600,6,4,0,2020
L09,2025-01-25,Villa jardin,Rabat,Souissi,villa,vente,3000000,200,4,3,0,2015
L10,2025-02-01,Bureau,Rabat,Agdal,bureau,echange,700000,60,0,1,4,2012
"""


def build_raw_rows():
    """Return the sample listings as bronze rows."""
    return [
        {"row_id": row_id, **{name: value or None for name, value in record.items()}}
        for row_id, record in enumerate(csv.DictReader(CSV.splitlines()))
    ]


def write(folder):
    """Write the sample listings to a single CSV file and return its path."""
    path = folder / "annonces.csv"
    path.write_text(CSV, encoding="utf-8")
    return str(path)
