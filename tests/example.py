"""Sample source data small enough to verify by hand. All people and data errors are synthetic."""

from pathlib import Path

from starsmith import schemas

CSV_LINES = {
    schemas.CUSTOMERS: [
        "1,KU01, Ida,Lund ,M,F,2025-10-06",
        "2,KU02,Omar,Reyes,M,,2025-10-06",
        "2,KU02,Omar,Reyes,s, m ,2026-01-25",
        "3,KU03,Mei,Tanaka,,X,2025-10-07",
        "4,KU04,Noor,Haddad,S,F,someday",
        ",KU99,No,Body,S,M,2025-10-06",
        "five,KU05,Bad,Id,S,M,2025-10-06",
    ],
    schemas.PRODUCTS: [
        "10,BK-RD-FRAME-58,Road Frame,,R ,2003-07-01,",
        "21,AC-HE-HELMET,Helmet,12,S,2021-07-01,2017-12-28",
        "22,AC-HE-HELMET,Helmet,14,S,2022-07-01,2018-12-27",
        "23,AC-HE-HELMET,Helmet,13,s,2023-07-01,",
        "30,ZZ-ZZ-KITE,Kite,5,,2022-01-01,2022-06-30",
    ],
    schemas.SALES: [
        "SO1,HELMET,1,20231229,20240105,20240110,26,2,13",
        "SO2,HELMET,2,0,20240105,20240110,26,2,-13",
        "SO3,FRAME-58,3,32154,20240105,20240110,,3,10",
        "SO4,FRAME-58,4,20231229,20240105,20240110,30,3,",
        "SO5,HELMET,99,20231229,20240105,20240110,100,2,0",
        "SO6,NO-SUCH,1,20231229,20240105,20240110,100,2,-40",
        "SO7,KITE,1,,20240105,20240110,,2,",
        "SO8,KITE,1,20240110,20240105,20240110,7,0,",
        "SO9,KITE,4,20240201,20240205,20240210,25,2,",
        "SO10,KITE,4,2024",
    ],
    schemas.DEMOGRAPHICS: [
        "NASKU01,1971-10-06,Male",
        "nasKU02,2050-01-01,M",
        "KU03,1900-01-01, female ",
        "KU04,1940-05-05,",
        "NASKU77,1980-01-01,",
    ],
    schemas.LOCATIONS: [
        "KU-01,Australia ",
        "KU-02,DE",
        "KU-03,usa",
        "KU-04,  ",
        "KU-88,",
    ],
    schemas.CATEGORIES: [
        "AC_HE,Accessories,Helmets,Yes",
        "BK_RD,Bikes,Road Frames,Yes",
    ],
}


def header(feed: str) -> str:
    return ",".join(schemas.BRONZE[feed].names)


def write_landing(landing_dir: Path) -> str:
    """Write the sample data as one CSV file per feed, with Windows line endings."""
    for feed, lines in CSV_LINES.items():
        (landing_dir / feed).mkdir(parents=True)
        text = "".join(f"{line}\r\n" for line in [header(feed), *lines])
        (landing_dir / feed / "full.csv").write_bytes(text.encode())
    return str(landing_dir)
