"""Small edge-case tables with nulls, ties, duplicates, skewed keys and invalid values.

All agencies, people, numbers and places are synthetic, and the malformed data is intentional.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from perdiem import schema as c
from tests.support import make_lineage, payment, trip

SKEWED_ID = "0" * 19
LOAD_YEARS = (2019, 2021, 2024, 2026, 2027)

AGENCIES = [
    *["Órgão A"] * 5,
    "órgão a",
    "Órgão A ",
    "TODOS OS ÓRGÃOS",
    "a/b=c%20:*",
    "",
    None,
]
NUMBERS = [*(f"***.000.00{n}-00" for n in range(8)), "***.***.***-**", "", None]
NAMES = ["ANA EXEMPLO", "Ana Exemplo", "ÁLVARO TESTE", "Identidade reservada", "", None]
PLACES = [
    ("Alfa", "AA"),
    ("Alfa", "BB"),
    ("Água", "AA"),
    ("Ômega", None),
    ("", ""),
    (None, "AA"),
]
MODES = ["Aéreo", "AÉREO", "Rodoviário", "", None]
FLAGS = ["SIM", "sim ", "NÃO", "Não", "NAO", "S", "", None]
SEQUENCES = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "10",
    "01",
    " 2",
    "0",
    "1A",
    "9999999999",
    "",
    None,
]
TIMES = ["00:00", "13:45", "23:59", "24:00", "9:05", "13:45:10", "", None]
EDGE_CASE_AMOUNTS = [
    "0,00",
    "-0,00",
    "-80,00",
    " 12,5 ",
    "1.5",
    "1.000,00",
    "1000,00",
    "10,500",
]
INVALID_AMOUNTS = [
    "",
    "-",
    "R$ 1,00",
    "1,2,3",
    "(30,00)",
    "NaN",
    "Infinity",
    "1e999",
    None,
]
INVALID_DATES = [
    "31/02/2020",
    "1/2/2020",
    "2020-12-31",
    " 01/02/2020",
    "07/08/19",
    "",
    None,
]

_TRIP_HEADER = (
    '"Identificador do processo de viagem";"Nome do órgão superior";'
    '"Período - Data de início";"Valor diárias"'
)
_PAYMENT_HEADER = "Identificador do processo de viagem;Tipo de pagamento;Valor"

FILES = {
    "2018/2018_Viagem.csv": [
        _TRIP_HEADER,
        '"1";"Órgão; A";"31/12/2018";"1.000,00"',
        '"1";"Órgão; A";"31/12/2018";"1000,00"',
        "",
        '"2";"Órgão \\"B\\"";"";" 12,5 "',
        "   ",
        '"3";" Órgão C "',
        '"4";"Órgão C";"01/01/2019";"5,00";"surplus";""',
        ";;;",
        "#5;Órgão C;01/01/2019;7,00",
    ],
    "2021/2021_tarde + 100% [v2]_Viagem.csv": [
        "VALOR DIARIAS ;Observação;periodo_data_de_inicio;Identificador do processo de viagem;"
        "Nome do Órgão Superior",
        '1000,00;;31/12/2018;1;"Órgão; A"',
        '1000,00;revista;31/12/2018;1;"Órgão; A"',
    ],
    "2021/2021_vazio_Viagem.csv": ["Nome;Nº do ofício"],
    "avulsos/extra_Viagem.csv": [_TRIP_HEADER, "6;;31/02/2020;R$ 1,00"],
    "2018/2018_Pagamento.csv": [
        _PAYMENT_HEADER,
        "1;DIÁRIAS;1000,00",
        "1;DIÁRIAS;1000,00",
    ],
    "2022/2022_Pagamento.csv": [
        "Valor;Observação;Identificador do processo de viagem",
        "5,00;x;4",
    ],
    "2022/2022_repetido_Pagamento.csv": ["Valor; VALOR ;Nome", "1;2;3"],
    "2022/2022_anonimo_Pagamento.csv": ['Valor;"";(?)', "1;2;3"],
    "2022/2022_branco_Pagamento.csv": ["", _PAYMENT_HEADER, "1;DIÁRIAS;1,00"],
    "2022/2022_Trecho.csv": [None, "1;1;Alfa"],
    "2018/2018_Trecho.csv": [
        "Identificador do processo de viagem;Sequência Trecho;Destino - Cidade",
        "1;2;Alfa",
        "1;10;Água",
    ],
    "2018/2018_viagem.csv": [_TRIP_HEADER, "7;Órgão A;01/01/2018;1,00"],
    "2018/2018_Viagem.csv.bak": [_TRIP_HEADER, "8;Órgão A;01/01/2018;1,00"],
    "2018/antigo/2018_Viagem.csv": [_TRIP_HEADER, "9;Órgão A;01/01/2018;1,00"],
    "2018_Viagem.csv": [_TRIP_HEADER, "10;Órgão A;01/01/2018;1,00"],
}


class _RowGenerator(random.Random):
    def trip_id(self) -> str | None:
        if self.random() < 1 / 3:
            return SKEWED_ID
        return self.choice([None, "", " 7", *(f"{n:019d}" for n in range(150))])

    def amount(self) -> str | None:
        if self.random() < 0.4:
            return self.choice(EDGE_CASE_AMOUNTS + INVALID_AMOUNTS)
        return f"{self.lognormvariate(5, 1.5):.2f}".replace(".", ",")

    def days(self) -> list[str | None]:
        start = self.choice([date(2019, 12, 28), date(2020, 2, 27), date(2025, 6, 1)])
        start += timedelta(self.choice([0, 0, 0, 1, 3, 9, 40]))
        end = start + timedelta(self.choice([-2, 0, 2, 2, 2, 5, 400]))
        return [
            self.choice(INVALID_DATES) if self.random() < 0.08 else f"{day:%d/%m/%Y}"
            for day in (start, end)
        ]

    def route(self) -> dict:
        endpoints = (*self.choice(PLACES), *self.choice(PLACES))
        route = dict(zip((c.FROM_CITY, c.FROM_STATE, c.TO_CITY, c.TO_STATE), endpoints))
        return {c.TRIP_ID: self.trip_id(), c.MODE: self.choice(MODES), **route}

    def trip(self) -> dict:
        start, end = self.days()
        cost_columns = (c.ALLOWANCE_COST, c.TICKET_COST, c.OTHER_COST, c.REFUND)
        return {
            c.TRIP_ID: self.trip_id(),
            c.STATUS: self.choice(
                ["Realizada", "Não realizada", "CANCELADA ", "", None]
            ),
            c.URGENT: self.choice(FLAGS),
            c.AGENCY: self.choice(AGENCIES),
            c.BODY: self.choice(["Instituto X", "Instituto X", "Fundação Y", None]),
            c.CPF: self.choice(NUMBERS),
            c.NAME: self.choice(NAMES),
            c.JOB_TITLE: self.choice(["TÉCNICO", "DIRETOR", None]),
            c.START: start,
            c.END: end,
            **{column: self.amount() for column in cost_columns},
        }

    def payment(self) -> dict:
        payment_type = self.choice(["DIÁRIAS", "PASSAGEM", "", None])
        columns = {c.AGENCY: self.choice(AGENCIES), c.PAYMENT_TYPE: payment_type}
        return payment(self.trip_id(), self.amount(), **columns)

    def ticket(self) -> dict:
        return {
            **self.route(),
            c.FARE: self.amount(),
            c.FEE: self.amount(),
            c.PURCHASE_DATE: self.days()[0],
            "hora_da_emissao_compra": self.choice(TIMES),
        }

    def leg(self) -> dict:
        date_fields = dict(zip(("origem_data", "destino_data"), self.days()))
        numeric_fields = {
            c.SEQUENCE: self.choice(SEQUENCES),
            c.ALLOWANCES: self.amount(),
        }
        return {**self.route(), **date_fields, **numeric_fields}

    def delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        )
        return [
            {**make_lineage(self.choice(LOAD_YEARS)), **row} for row in with_duplicates
        ]


def _edge_case_trips() -> list[dict]:
    def make_agency_trips(agency: str, *costs: str) -> list[dict]:
        return [
            trip(f"{agency} {n}", cost, **{c.AGENCY: agency})
            for n, cost in enumerate(costs)
        ]

    long_text = "palavra " * 2500
    duplicate_trip = trip("repeated", **{c.START: "05/05/2015", c.END: "06/05/2015"})
    return [
        *make_agency_trips("Único", "70,00"),
        *make_agency_trips("Iguais", *["0,10"] * 15),
        *make_agency_trips("Barato", *["500,00"] * 30, "-900,00"),
        *make_agency_trips("Empate", *["10,00"] * 60, "9.000,00", "9000,00"),
        trip("no number", **{c.AGENCY: "Sem números", c.CPF: None}),
        trip("paid in full", "0,10", **{c.TICKET_COST: "0,20"}),
        trip("long", motivo=long_text + "a"),
        trip("long", motivo=long_text + "b"),
        {**duplicate_trip, **make_lineage(2019)},
        {**duplicate_trip, **make_lineage(2027)},
        dict.fromkeys(c.TRIPS.columns),
    ]


def tables() -> dict[c.Entity, list[dict]]:
    gen = _RowGenerator(7)
    rows_by_entity = {
        c.TRIPS: [gen.trip() for _ in range(400)] + _edge_case_trips(),
        c.PAYMENTS: [gen.payment() for _ in range(300)]
        + [payment("paid in full", "0,30")],
        c.TICKETS: [gen.ticket() for _ in range(600)],
        c.LEGS: [gen.leg() for _ in range(600)],
    }
    return {
        entity: gen.delivered(records) for entity, records in rows_by_entity.items()
    }
