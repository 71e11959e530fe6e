"""Schemas of the four travel entities and the column names shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

# Source column names, after header sanitization.
TRIP_ID = "identificador_do_processo_de_viagem"
REQUEST = "numero_da_proposta_pcdp"
STATUS = "situacao"
URGENT = "viagem_urgente"
AGENCY = "nome_do_orgao_superior"
BODY = "nome_orgao_solicitante"
CPF = "cpf_viajante"
NAME = "nome"
JOB_TITLE = "cargo"
START = "periodo_data_de_inicio"
END = "periodo_data_de_fim"
ALLOWANCE_COST = "valor_diarias"
TICKET_COST = "valor_passagens"
REFUND = "valor_devolucao"
OTHER_COST = "valor_outros_gastos"
PAYMENT_TYPE = "tipo_de_pagamento"
PAID = "valor"
MODE = "meio_de_transporte"
FROM_STATE = "origem_uf"
FROM_CITY = "origem_cidade"
TO_STATE = "destino_uf"
TO_CITY = "destino_cidade"
FARE = "valor_da_passagem"
FEE = "taxa_de_servico"
PURCHASE_DATE = "data_da_emissao_compra"
SEQUENCE = "sequencia_trecho"
ALLOWANCES = "numero_diarias"
REMARK = "observacao"

# Metadata columns added at ingestion. They track a row's origin and are not business data.
SOURCE_PATH = "source_path"
SOURCE_YEAR = "source_year"
INGESTED_AT = "ingested_at"
LINEAGE_COLUMNS = (SOURCE_PATH, SOURCE_YEAR, INGESTED_AT)
RUN_NO = "run_no"

# Columns of the trip fact table and its metrics.
VALUE = "valor_total_viagem"
YEAR = "ano"
MONTH = "mes"
DURATION = "duracao_dias"
MAIN_CITY = "destino_principal_cidade"
MAIN_STATE = "destino_principal_uf"
MAIN_MODE = "meio_de_transporte_principal"
LEG_ALLOWANCES = "total_diarias_trecho"
SPEND = "gasto_total"
TRIP_COUNT = "qtd_viagens"
TRAVELER_COUNT = "qtd_viajantes_distintos"


class ColumnType(Enum):
    """The logical type that a raw string column is parsed into."""

    TEXT = "text"
    DATE = "date"
    TIME = "time"
    AMOUNT = "amount"
    FLAG = "flag"


@dataclass(frozen=True, eq=False)
class Entity:
    """A record type, defined by its table name, source file suffix and known columns.

    Source files may contain extra columns, which are stored and compared as strings.
    """

    table: str
    file_suffix: str
    columns: Mapping[str, ColumnType]

    @property
    def typed_columns(self) -> dict[str, ColumnType]:
        return {
            name: column_type
            for name, column_type in self.columns.items()
            if column_type is not ColumnType.TEXT
        }


TRIPS = Entity(
    "viagem",
    "_Viagem.csv",
    {
        TRIP_ID: ColumnType.TEXT,
        REQUEST: ColumnType.TEXT,
        STATUS: ColumnType.TEXT,
        URGENT: ColumnType.FLAG,
        AGENCY: ColumnType.TEXT,
        BODY: ColumnType.TEXT,
        CPF: ColumnType.TEXT,
        NAME: ColumnType.TEXT,
        JOB_TITLE: ColumnType.TEXT,
        START: ColumnType.DATE,
        END: ColumnType.DATE,
        "motivo": ColumnType.TEXT,
        ALLOWANCE_COST: ColumnType.AMOUNT,
        TICKET_COST: ColumnType.AMOUNT,
        REFUND: ColumnType.AMOUNT,
        OTHER_COST: ColumnType.AMOUNT,
    },
)

PAYMENTS = Entity(
    "pagamento",
    "_Pagamento.csv",
    {
        TRIP_ID: ColumnType.TEXT,
        REQUEST: ColumnType.TEXT,
        AGENCY: ColumnType.TEXT,
        "nome_do_orgao_pagador": ColumnType.TEXT,
        PAYMENT_TYPE: ColumnType.TEXT,
        PAID: ColumnType.AMOUNT,
    },
)

TICKETS = Entity(
    "passagem",
    "_Passagem.csv",
    {
        TRIP_ID: ColumnType.TEXT,
        MODE: ColumnType.TEXT,
        FROM_STATE: ColumnType.TEXT,
        FROM_CITY: ColumnType.TEXT,
        TO_STATE: ColumnType.TEXT,
        TO_CITY: ColumnType.TEXT,
        FARE: ColumnType.AMOUNT,
        FEE: ColumnType.AMOUNT,
        PURCHASE_DATE: ColumnType.DATE,
        "hora_da_emissao_compra": ColumnType.TIME,
    },
)

LEGS = Entity(
    "trecho",
    "_Trecho.csv",
    {
        TRIP_ID: ColumnType.TEXT,
        SEQUENCE: ColumnType.TEXT,
        "origem_data": ColumnType.DATE,
        FROM_STATE: ColumnType.TEXT,
        FROM_CITY: ColumnType.TEXT,
        "destino_data": ColumnType.DATE,
        "destino_pais": ColumnType.TEXT,
        TO_STATE: ColumnType.TEXT,
        TO_CITY: ColumnType.TEXT,
        MODE: ColumnType.TEXT,
        ALLOWANCES: ColumnType.AMOUNT,
    },
)

ENTITIES = (TRIPS, PAYMENTS, TICKETS, LEGS)
