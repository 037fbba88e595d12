"""Small test tables covering many edge cases.

All data is synthetic, and much of the text is intentionally malformed.
"""

import random
from datetime import datetime, timedelta

from ledgerloom.banks import BANK_CODES
from tests.support import (
    BASE_DATE,
    LOAD_TIME,
    group_by_table,
    cell,
    make_landed_file_row,
    make_raw_row,
    make_statement_sheet,
    make_workbook_row,
)

# Boundary values for each tolerance on a debit of 1000, for one cent, and for the imbalance limits.
_AMOUNTS = """
    1000 1000 1000 1000 1000.004 1000.005 1000.009 1000.01 999.99 980 979.99 950 949.99 900 899.99
    850 849.99 1050 1050.01 1100 1100.01 1150 1150.01 -1000 0.004 0.001 10000 10000.005 150000
""".split()
_EDGE_CASE_AMOUNTS = [
    *"1,000.00 1000,00 1,000 1.000,00 1,250,000 NaN 1.5d 1_000 $5 1e3 +1E-2 .5 5. - 1e12".split(),
    *("1 000,00", " 1000 ", "  ", "", "0", None),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2024",
    " 2024-01-01",
    "2024-01-01\n",
    "1/1/2024",
    "0000-01-01",
]
_DESCRIPTIONS = [
    *(
        "INVERSION LETRA",
        "inversion letra",
        "INVERSIÓN",
        "DEB. VARIOS 12",
        "deb. varios",
    ),
    *(
        "CAMBIOS",
        "VTO.\nDE LETRA",
        "LETRA VTO",
        "RESCATE FONDO",
        "PLAZO FIJO",
        "RETENCION",
    ),
    *(
        "IMPRENTA SUR",
        "COMPRA  OUTLET",
        "compra\N{NO-BREAK SPACE}outlet ",
        "COMPRA OUTLE",
    ),
    *(
        "COMPRA OUTLET 🙂",
        "COMPRA OUTLET 🙃",
        "SALDO FINAL",
        "MI SALDO ANTERIOR",
        "SALDO FINAL ",
    ),
    *("", " ", None),
]
_LOAD_TIMES = [
    None,
    *[LOAD_TIME + timedelta(minutes=minutes) for minutes in (0, 30, 60.5, 75)],
    datetime(2025, 1, 1),
    datetime(2025, 2, 10, 23, 50),
]
_SCOTIA_HEADER = "Suc,Fecha,Fecha Valor,Descripcion,Comprobante,Debito,Credito"
_BBVA_HEADER = (
    'Consulta\n"unclosed\n\n,,\n\nFecha,Concepto,Referencia,Debito,Credito,Saldo'
)


def tables() -> dict[str, list[dict]]:
    return {
        **group_by_table(raw_rows()),
        "itau_account_lines": generate_account_lines(seed=1),
        "bbva_account_lines": generate_account_lines(seed=2),
        "statement_files": statement_files(),
        "itau_workbooks": workbooks(),
        "conversion_log": [
            {"file_id": file_id, "written_at": LOAD_TIME + timedelta(days=days)}
            for file_id, days in [(2, -1), (2, -1), (3, -1), (3, 0), (99, 0)]
        ],
    }


def raw_rows() -> list[dict]:
    rng = random.Random(7)
    rows = [_generate_random_row(rng) for _ in range(900)]
    for row in rng.sample(rows, 200):
        overrides = {"_sdc_batched_at": rng.choice(_LOAD_TIMES), "saldo": "1"}
        rows += [row | overrides | {"_sdc_filename": rng.choice("abcd")}] * rng.choice(
            [1, 2]
        )
    return rows + _make_edge_case_rows()


def generate_account_lines(seed: int) -> list[dict]:
    """Generate short statements with duplicates, conflicting line numbers and few valid balances."""
    rng = random.Random(seed)
    rows = [
        _generate_random_row(rng)
        | {
            "account_no": rng.randrange(3),
            "line_no": rng.randrange(-2, 14),
            "saldo": rng.choice([None, None, "N/D", "100", "-50.5", "0"]),
            "_sdc_filename": rng.choice("abcÉ"),
            "_sdc_batched_at": rng.choice([None, LOAD_TIME, LOAD_TIME, LOAD_TIME]),
        }
        for _ in range(400)
    ]
    return rows + rng.sample(rows, 50)


def _generate_random_row(rng: random.Random) -> dict:
    transaction_date = BASE_DATE + timedelta(
        rng.choice([25, 175, 205, 235, 390]) + rng.randrange(12)
    )
    date_text = rng.choice([f"{transaction_date}", f"{transaction_date:%d/%m/%Y}"])

    def sample_amount() -> str | None:
        return rng.choice(_AMOUNTS if rng.random() < 0.85 else _EDGE_CASE_AMOUNTS)

    amounts = [
        sample_amount(),
        sample_amount() if rng.random() < 0.1 else rng.choice([None, "", "0"]),
    ]
    rng.shuffle(amounts)
    return make_raw_row(
        rng.choice(["itau", *BANK_CODES]),
        date_text if rng.random() < 0.95 else rng.choice(_EDGE_CASE_DATES),
        *amounts,
        text=rng.choice(_DESCRIPTIONS),
        ref=rng.choice([None, "", "7"]),
        holder_id=rng.choice([1, 1, 1, 2, 3, -4]),
        loaded=rng.choice(_LOAD_TIMES),
        saldo=sample_amount(),
        suc=rng.choice([None, "001"]),
        fecha_valor=rng.choice([date_text, *_EDGE_CASE_DATES]),
        _sdc_filename=rng.choice([None, "a", "b", "É"]),
    )


def _make_edge_case_rows() -> list[dict]:
    def make_row(holder_id, *args, bank="itau", **overrides):
        return make_raw_row(bank, *args, holder_id=holder_id, **overrides)

    rollovers = [make_row(5, 185 * n, 200_000, None, "LETRA") for n in range(6)]
    rollovers += [
        make_row(5, 185 * n + 182, None, 205_000, "CAMBIOS") for n in range(5)
    ]
    rent_payments = [
        make_row(6, 15 + 30 * n, 500, None, "ALQUILER")
        for n in range(20)
        if n not in (6, 12)
    ]
    return [
        *rollovers,
        *rent_payments,
        # Fingerprint collision: different field values concatenate to the same string.
        make_row(7, 3, 70, None, "FONDO|x", "a"),
        make_row(7, 3, 70, None, "x", "a|FONDO"),
        # An investment recovered by its own row, one never recovered, and whitespace variants.
        make_row(7, 4, 300, 300, "FONDO"),
        make_row(7, 760, 9, None, "FONDO"),
        make_row(7, 760, 9, 0, " fondo", ""),
        # The latest row, which sets the as-of date for investment aging, is an ordinary purchase.
        make_row(10, 1080, 1),
        # A statement that reconciles.
        make_row(8, None, None, None, "SALDO ANTERIOR", saldo="-10"),
        make_row(8, 130, None, 1000, "SUELDO"),
        make_row(8, None, None, None, "SALDO FINAL", saldo="990"),
        # A holder with no valid rows.
        make_row(9, None, bank="bbva"),
        make_row(9, "soon"),
    ]


def statement_files() -> list[dict]:
    line = '001,05/01/2024,,"GIRO, ""PROPIO""",7,"100,00",'
    scotia_contents = [
        f"{_SCOTIA_HEADER}\n{line}\n{line}\n\n,,,,,,\n",
        f'\N{BYTE ORDER MARK}"Suc",FECHA , debito,Debito,extra\r\n"",2024-02-01, 5 ,6,x\r\n\r\n',
        f'{_SCOTIA_HEADER}\n{line},\n001,05/01\n{line[:22]}\n1,2,3,a"b,5,6,7\n1,2,3,"a"b,5,6,7',
        f'Suc,"Fecha\n{line}\n\n{line}',
        f"fecha,descripcion\n2024-03-01,a\rb\n2024-03-02,\"{'memo, 🙂 ' * 3000}\"",
        "\nalone\na,b",
        _SCOTIA_HEADER,
        "",
        None,
    ]
    bbva_contents = [
        f'{_BBVA_HEADER}\n2024-01-08,RECIBIDO,,,100.00,"1,100.00"\n\n,,,,,\n  ,x,,,,\nshort\n',
        _BBVA_HEADER,
        "Consulta\n",
    ]
    files = [
        (f"data/scotia/debito/c{n % 3}.csv", text)
        for n, text in enumerate(scotia_contents)
    ]
    files += [
        (f"data/bbva/debito/e {n}.csv", text) for n, text in enumerate(bbva_contents)
    ]
    files += [
        (f"data/scotia/{unmatched_path}", scotia_contents[0])
        for unmatched_path in (
            "debito/a.CSV",
            "debito/old/a.csv",
            "credito/a.csv",
            "debito/a.csv\n",
        )
    ]
    return [
        make_landed_file_row(n, path, content=text)
        for n, (path, text) in enumerate(files)
    ]


def workbooks() -> list[dict]:
    numbers = [
        1500.0,
        -0.25,
        -1e-9,
        2.9999999,
        0.1234565,
        1e14,
        1e15,
        float("nan"),
        float("inf"),
    ]
    date_serials = [
        0.0,
        -0.25,
        45_296.5,
        45_296.999_999,
        2_958_465.0,
        2_958_466.0,
        -693_594.0,
        1e12,
        None,
    ]
    edge_case_sheet = {
        "sheet_name": "A sheet name that is longer than allowed",
        "grid": [
            [cell(number) for number in numbers],
            [cell(serial, "date") for serial in date_serials],
            [cell(value, "boolean") for value in (0.0, 2.0, None)],
            [
                None,
                cell(7.0, "error"),
                cell("x", "formula"),
                cell(""),
                cell(None, "text"),
            ],
        ],
    }
    statement = make_statement_sheet(
        ["01/01/2024", "SALDO ANTERIOR", None, None, 10.0],
        [cell(45_298.0, "date"), 'TRASPASO "A"\n', None, 100.0, 110.0, "extra"],
        [cell(45_299.25, "date"), "COMPRA", 1.5],
        [],
        ["31/01/2024", "", "20"],
    )
    return [
        make_workbook_row(
            1,
            edge_case_sheet,
            statement,
            make_statement_sheet(["02/02/2024", "SECOND SHEET", 1.0]),
        ),
        make_workbook_row(2, statement, date_mode=1, holder_id=2),
        make_workbook_row(
            3,
            make_statement_sheet(
                [3.0, "2024-03-01"], header=[" DEBITO", "fecha", None]
            ),
        ),
        make_workbook_row(
            4, edge_case_sheet, None, {"sheet_name": None, "grid": None}, date_mode=None
        ),
        make_workbook_row(5, statement | {"grid": statement["grid"][:4]}),
        make_workbook_row(6, sheets=None),
        make_workbook_row(
            7, statement, file_path="data/itau/debito/debito_xls/estado.xls.tmp"
        ),
    ]
