"""The supported banks and the layout of their statements."""

from dataclasses import dataclass

CURRENCY = "UYU"


@dataclass(frozen=True)
class Bank:
    """A bank's identifiers, statement layout and amount format."""

    code: str
    name: str
    columns: tuple[str, ...]
    preamble_rows: int
    amounts_have_commas: bool

    @property
    def table(self) -> str:
        """Name of the bank's raw table, which is also its stream name in lineage columns."""
        return f"{self.code}_debito"

    @property
    def landing_folder(self) -> str:
        """Landing directory for the bank's statements, relative to a holder's directory."""
        return f"data/{self.code}/debito"


ITAU = Bank(
    code="itau",
    name="Banco Itaú",
    columns=("fecha", "concepto", "referencia", "debito", "credito", "saldo"),
    preamble_rows=6,
    amounts_have_commas=False,
)
SCOTIA = Bank(
    code="scotia",
    name="Scotiabank",
    columns=(
        "suc",
        "fecha",
        "fecha_valor",
        "descripcion",
        "comprobante",
        "debito",
        "credito",
    ),
    preamble_rows=0,
    amounts_have_commas=True,
)
BBVA = Bank(
    code="bbva",
    name="Banco BBVA",
    columns=("fecha", "concepto", "referencia", "debito", "credito", "saldo"),
    preamble_rows=5,
    amounts_have_commas=True,
)

BANKS = (ITAU, SCOTIA, BBVA)
CSV_BANKS = (SCOTIA, BBVA)
BANK_CODES = tuple(bank.code for bank in BANKS)
ALL_BANKS = "all_banks"


def bank_by_code(code: str) -> Bank:
    """Look up a bank by code, raising ``ValueError`` if the code is unknown."""
    if code not in BANK_CODES:
        raise ValueError(
            f"unknown bank {code!r}; expected one of {', '.join(BANK_CODES)}"
        )
    return BANKS[BANK_CODES.index(code)]
