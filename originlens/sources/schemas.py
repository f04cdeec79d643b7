"""Declared schemas of the source tables and of the two stored targets.

Column names are the data contract of the origination system and are kept
as they are (Portuguese); the code around them is English.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROPOSAL_COLUMNS = (
    ("proposta_id", LongType()),
    ("id_lojista", LongType()),
    ("id_agente_originador", StringType()),
    ("data_emissao", DateType()),
    ("status_id", IntegerType()),
    ("fase_atual_id", IntegerType()),
    ("motivo_recusa_id", IntegerType()),
    ("canal_id", IntegerType()),
    ("limite_credito_aprovado", MONEY),
)

PROPOSALS = _schema(*PROPOSAL_COLUMNS)

OCCUPATIONS = _schema(
    ("proposta_id", LongType()),
    ("classe_profissional", StringType()),
    ("renda_informada", StringType()),
)

SCORES = _schema(
    ("proposta_id", LongType()),
    ("perfil_score", StringType()),
)

PROPOSAL_VERSIONS = _schema(
    ("versao_id", LongType()),
    *PROPOSAL_COLUMNS,
    ("atualizado_em", TimestampNTZType()),
    ("recebido_em", TimestampNTZType()),
)

STATUSES = _schema(
    ("id", IntegerType()),
    ("codigo_status", StringType()),
    ("descricao_status", StringType()),
)

PHASES = _schema(
    ("id", IntegerType()),
    ("nome_fase_analise", StringType()),
)

REFUSAL_REASONS = _schema(
    ("id", IntegerType()),
    ("descricao_motivo_recusa", StringType()),
)

CHANNELS = _schema(
    ("id", IntegerType()),
    ("descricao_canal", StringType()),
)

RUN_LEDGER = _schema(
    ("execucao_id", LongType()),
    ("data_execucao", DateType()),
    ("iniciado_em", TimestampNTZType()),
    ("finalizado_em", TimestampNTZType()),
    ("codigo_saida", IntegerType()),
    ("mensagem_erro", StringType()),
)

# Source table name -> declared schema.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "proposta_credito": PROPOSALS,
    "classe_profissional_cliente": OCCUPATIONS,
    "resultado_motor_credito": SCORES,
    "proposta_credito_alteracao": PROPOSAL_VERSIONS,
    "status_proposta": STATUSES,
    "fase_analise_proposta": PHASES,
    "motivo_recusa": REFUSAL_REASONS,
    "canal_atendimento": CHANNELS,
    "execucao_carga": RUN_LEDGER,
}

# The 13 columns of the load's extract, in order.
EXTRACT = _schema(
    ("id_lojista", LongType()),
    ("id_agente_originador", StringType()),
    ("data_emissao", DateType()),
    ("safra_referencia", StringType()),
    ("status_codigo", StringType()),
    ("descricao_status", StringType()),
    ("nome_fase_analise", StringType()),
    ("classe_profissional", StringType()),
    ("renda_informada", StringType()),
    ("descricao_motivo_recusa", StringType()),
    ("canal_atendimento", StringType()),
    ("limite_credito_aprovado", MONEY),
    ("perfil_score", StringType()),
)

# Staging rows: the extract plus the income band.
STAGING = StructType(EXTRACT.fields + [StructField("faixa_renda", StringType(), True)])

# Grouping keys of the daily table, in stored column order.
DAILY_KEYS = (
    "id_lojista",
    "id_agente_originador",
    "data_emissao",
    "status_codigo",
    "descricao_status",
    "classe_profissional",
    "faixa_renda",
    "descricao_motivo_recusa",
    "canal_atendimento",
    "limite_credito_aprovado",
    "perfil_score",
)

DAILY = StructType(
    [STAGING[name] for name in DAILY_KEYS]
    + [StructField("quantidade_propostas", LongType(), True)]
)
